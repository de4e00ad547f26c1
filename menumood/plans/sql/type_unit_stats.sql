WITH types AS (
    SELECT restaurant_type, count(quantity_sold) AS n,
        list_transform([avg(quantity_sold)::DECIMAL(32, 11),
            stddev_samp(quantity_sold)::DECIMAL(32, 11), coalesce(sum(sales), 0)::DECIMAL(32, 11)],
            lambda amount: {{cents}}::DOUBLE) AS figures
    FROM {{sales}} WHERE restaurant_type IS NOT NULL GROUP BY restaurant_type
)
SELECT restaurant_type, n, figures[1] AS mean_units, figures[2] AS std_units, figures[3] AS sales
FROM types
