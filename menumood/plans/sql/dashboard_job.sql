WITH labelled AS (
    SELECT filter_id, sales, quantity_sold, sentiment,
        unnest(['total', 'restaurant_type', 'meal_type', 'weather_condition', 'has_promotion',
            'weekday', 'month', 'top_item']) AS panel,
        unnest(['all', restaurant_type, meal_type, weather_condition, has_promotion::VARCHAR,
            dayname(date), strftime(date, '%Y-%m'), menu_item_name]) AS label
    FROM {{matched}}
), panels AS (
    SELECT filter_id, panel, label, count(*) AS records, coalesce(sum(sales), 0)::DOUBLE AS sales,
        coalesce(sum(quantity_sold), 0)::BIGINT AS quantity_sold, favg(sentiment) AS sentiment
    FROM labelled WHERE label IS NOT NULL GROUP BY ALL
)
SELECT * FROM panels
QUALIFY panel <> 'top_item'
    OR row_number() OVER (PARTITION BY filter_id, panel ORDER BY quantity_sold DESC, label) <= 10
