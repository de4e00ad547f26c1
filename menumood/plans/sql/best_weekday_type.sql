SELECT restaurant_type, day_of_week, amount::DOUBLE AS sales
FROM {{weekday_types}} ORDER BY amount DESC, day_of_week, restaurant_type LIMIT 1
