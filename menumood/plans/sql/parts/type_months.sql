-- Mean units for every restaurant type and every month in which any type has rows.
WITH means AS (
    SELECT restaurant_type, month(date) AS m, avg(quantity_sold) AS mean, count(*) AS records
    FROM {{sales}} WHERE restaurant_type IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT restaurant_type, unnest((SELECT list(DISTINCT m) FROM means)) AS m
    FROM (SELECT DISTINCT restaurant_type FROM means)
)
SELECT restaurant_type, m, IF(records IS NULL, 0, mean) AS mean_units
FROM cells LEFT JOIN means USING (restaurant_type, m)
