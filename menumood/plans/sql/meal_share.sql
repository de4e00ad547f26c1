WITH meals AS (
    SELECT meal_type, coalesce(sum(sales), 0) AS amount
    FROM {{sales}} WHERE meal_type IS NOT NULL GROUP BY ALL
)
SELECT meal_type, row_number() OVER (ORDER BY amount DESC, meal_type)::INT AS rank,
    amount::DOUBLE AS sales, amount::DOUBLE / nullif(sum(amount) OVER (), 0)::DOUBLE AS share
FROM meals
