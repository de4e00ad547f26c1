WITH records AS {{enriched}}, scoped AS (
    SELECT 'all' AS scope, * REPLACE (NULL::BIGINT AS restaurant_id) FROM records
    UNION ALL SELECT 'restaurant', * FROM records WHERE restaurant_id IS NOT NULL
), windows AS (
    SELECT * REPLACE (date + unnest(range(window_days))::INTEGER AS date)
    FROM (SELECT *, unnest([7, 30]) AS window_days FROM scoped)
)
SELECT scope, restaurant_id, window_days, date, count(*) AS records,
    coalesce(sum(sales), 0)::DOUBLE AS total_sales,
    coalesce(sum(quantity_sold), 0)::BIGINT AS total_quantity,
    round(favg(sentiment), 12) AS avg_sentiment, count(DISTINCT menu_item_name) AS unique_items
FROM windows WHERE date <= (SELECT max(date) FROM records) GROUP BY ALL
