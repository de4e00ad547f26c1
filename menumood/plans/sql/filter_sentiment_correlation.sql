WITH series AS (
    SELECT filter_id AS k, any_value(sentiment) AS sentiment, coalesce(sum(sales), 0) AS sales,
        coalesce(sum(quantity_sold), 0) AS quantity_sold
    FROM {{matched}} GROUP BY filter_id, date
    UNION ALL BY NAME SELECT filter_id AS k FROM dashboard_filters
), tests AS {{correlation}}
SELECT k AS filter_id, s.n, s.r AS r_sales, u.r AS r_units, s.strength, s.direction, s.matters,
    s.slope, s.intercept
FROM tests AS s JOIN tests AS u USING (k) WHERE s.measure = 'sales' AND u.measure = 'quantity_sold'
