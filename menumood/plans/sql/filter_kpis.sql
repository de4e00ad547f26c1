SELECT filter_id, count(date) AS records, coalesce(sum(sales), 0)::DOUBLE AS total_sales,
    coalesce(sum(quantity_sold), 0)::BIGINT AS total_quantity, favg(sentiment) AS avg_sentiment,
    count(DISTINCT menu_item_name) AS unique_items
FROM dashboard_filters LEFT JOIN {{matched}} USING (filter_id) GROUP BY filter_id
