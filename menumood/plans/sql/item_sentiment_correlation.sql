WITH series AS (
    SELECT menu_item_name AS k, any_value(sentiment) AS sentiment, coalesce(sum(sales), 0) AS sales,
        coalesce(sum(quantity_sold), 0) AS quantity_sold
    FROM {{enriched}} WHERE menu_item_name IS NOT NULL GROUP BY menu_item_name, date
)
SELECT k AS menu_item_name, measure, n, r, p AS p_value, strength, direction, significant
FROM {{correlation}}
