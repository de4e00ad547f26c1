WITH texts AS (
    SELECT *, list_transform([restaurant_type, menu_item_name, meal_type, weather_condition],
        lambda t: IF(t IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, t)) AS kept
    FROM {{enriched}}
)
SELECT date, restaurant_id, kept[1] AS restaurant_type, kept[2] AS menu_item_name,
    kept[3] AS meal_type, kept[4] AS weather_condition, has_promotion,
    actual_selling_price::DOUBLE AS actual_selling_price, quantity_sold, sales::DOUBLE AS sales,
    sentiment, num_posts, dayname(date) AS day_of_week, monthname(date) AS month,
    year(date)::INT AS year, week(date)::INT AS week
FROM texts
