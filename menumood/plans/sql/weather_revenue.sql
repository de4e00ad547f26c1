WITH conditions AS (
    SELECT weather_condition, coalesce(sum(sales), 0) AS amount
    FROM {{sales}} WHERE weather_condition IS NOT NULL GROUP BY ALL
)
SELECT weather_condition, row_number() OVER (ORDER BY amount DESC, weather_condition)::INT AS rank,
    amount::DOUBLE AS sales
FROM conditions
