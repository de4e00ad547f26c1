SELECT date_trunc('month', date)::DATE AS month_start, restaurant_type, meal_type, has_promotion,
    count(*) AS records, coalesce(sum(sales), 0)::DOUBLE AS total_sales,
    coalesce(sum(quantity_sold), 0)::BIGINT AS total_quantity, favg(sentiment) AS avg_sentiment,
    count(DISTINCT menu_item_name) AS unique_items
FROM {{enriched}}
GROUP BY month_start, CUBE (restaurant_type, meal_type, has_promotion)
HAVING (grouping(restaurant_type) = 1 OR restaurant_type IS NOT NULL)
    AND (grouping(meal_type) = 1 OR meal_type IS NOT NULL)
    AND (grouping(has_promotion) = 1 OR has_promotion IN (0, 1))
