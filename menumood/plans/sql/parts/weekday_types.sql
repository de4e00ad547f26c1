SELECT restaurant_type, dayname(date) AS day_of_week, coalesce(sum(sales), 0) AS amount
FROM {{sales}} WHERE restaurant_type IS NOT NULL GROUP BY ALL
