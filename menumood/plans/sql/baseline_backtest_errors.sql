WITH records AS (
    SELECT dense_rank() OVER (ORDER BY restaurant_id, menu_item_name) AS k, *
    FROM {{sales}} WHERE restaurant_id IS NOT NULL AND menu_item_name IS NOT NULL
), series AS {{regular}}, training AS (
    SELECT k, count(*) AS train_days, arg_max(quantity_sold, date) AS predicted
    FROM series WHERE split = 'train' GROUP BY k
)
SELECT restaurant_id, menu_item_name, train_days, count(*) AS test_days, predicted,
    avg(abs(quantity_sold - predicted)) AS mae, sqrt(avg((quantity_sold - predicted) ** 2)) AS rmse,
    100 * avg(abs((quantity_sold - predicted) / nullif(quantity_sold, 0))) AS mape,
    count(*) FILTER (quantity_sold = 0) AS zero_days
FROM series JOIN training USING (k)
JOIN (SELECT DISTINCT k, restaurant_id, menu_item_name FROM records) USING (k)
WHERE split = 'test' GROUP BY ALL
