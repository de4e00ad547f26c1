WITH types AS (
    SELECT restaurant_type, favg(sentiment) AS sentiment, coalesce(sum(sales), 0)::DOUBLE AS sales
    FROM {{enriched}} WHERE restaurant_type IS NOT NULL GROUP BY ALL
)
SELECT restaurant_type,
    row_number() OVER (ORDER BY round(sentiment, 12) DESC, restaurant_type)::INT AS rank,
    sentiment, sales
FROM types
