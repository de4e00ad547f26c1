-- The rows of "records", once for each comparison factor.
SELECT *, unnest(['meal_type', 'restaurant_type', 'has_promotion', 'weather_condition']) AS factor,
    unnest([meal_type, restaurant_type, has_promotion::VARCHAR, weather_condition]) AS level
FROM records
