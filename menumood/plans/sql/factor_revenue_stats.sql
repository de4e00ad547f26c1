WITH records AS {{sales}}, stats AS (
    SELECT factor, level, count(sales) AS n, favg(sales::DOUBLE) AS mean, stddev_samp(sales) AS std,
        coalesce(sum(sales), 0) AS amount
    FROM {{levels}} WHERE level IS NOT NULL GROUP BY ALL
)
SELECT factor, level,
    CASE factor WHEN 'meal_type' THEN 'Meal Type' WHEN 'restaurant_type' THEN 'Restaurant Type'
        WHEN 'has_promotion' THEN 'Has Promotion' ELSE 'Weather Condition' END AS factor_title,
    row_number() OVER (PARTITION BY factor ORDER BY round(mean, 10) DESC NULLS LAST, level)::INT
        AS rank,
    n, mean, std, amount::DOUBLE AS total, '$' || format('{:,.2f}', {{cents}}::DOUBLE) AS total_text
FROM stats
