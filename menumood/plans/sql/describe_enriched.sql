WITH cells AS (
    SELECT unnest(['date', 'restaurant_id', 'has_promotion', 'actual_selling_price',
            'quantity_sold', 'sales', 'sentiment', 'num_posts']) AS column_name,
        unnest([(date - DATE '1970-01-01')::DOUBLE, restaurant_id, has_promotion,
            actual_selling_price, quantity_sold, sales, sentiment, num_posts]) AS x
    FROM (FROM {{enriched}} UNION ALL BY NAME SELECT NULL AS date)
)
SELECT column_name, count(x) AS n, favg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM cells GROUP BY column_name
