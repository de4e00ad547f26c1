WITH weekdays AS (
    SELECT restaurant, isodow(date) AS number, dayname(date) AS name,
        coalesce(sum(sales), 0) AS amount
    FROM (SELECT *, unnest(['all', restaurant_id::VARCHAR]) AS restaurant FROM {{sales}})
    WHERE restaurant IS NOT NULL GROUP BY ALL
)
SELECT restaurant, first(name ORDER BY amount DESC, number) AS best_day,
    max(amount)::DOUBLE AS best_sales, first(name ORDER BY amount, number) AS worst_day,
    min(amount)::DOUBLE AS worst_sales,
    IF(worst_sales > 0, (best_sales / worst_sales - 1) * 100, 0) AS variation_pct
FROM weekdays GROUP BY restaurant
