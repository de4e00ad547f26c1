WITH matched AS {{matched}}, types AS (
    SELECT filter_id, first(name ORDER BY amount DESC, name) AS best_type,
        max(amount)::DOUBLE AS best_sales, last(name ORDER BY amount DESC, name) AS worst_type,
        min(amount)::DOUBLE AS worst_sales, (max(amount) - min(amount))::DOUBLE AS gap
    FROM (
        SELECT filter_id, restaurant_type AS name, coalesce(sum(sales), 0) AS amount
        FROM matched WHERE restaurant_type IS NOT NULL GROUP BY ALL
    ) GROUP BY filter_id
), weekdays AS (
    SELECT filter_id, first(name ORDER BY amount DESC, number) AS best_day,
        first(name ORDER BY amount, number) AS worst_day,
        IF(min(amount) > 0, (max(amount)::DOUBLE / min(amount) - 1) * 100, 0) AS variation_pct
    FROM (
        SELECT filter_id, isodow(date) AS number, dayname(date) AS name,
            coalesce(sum(sales), 0) AS amount
        FROM matched GROUP BY ALL
    ) GROUP BY filter_id
), pairs AS (
    SELECT filter_id, restaurant_type AS top_type, name AS top_day, amount::DOUBLE AS top_sales
    FROM (
        SELECT filter_id, restaurant_type, dayname(date) AS name, coalesce(sum(sales), 0) AS amount
        FROM matched WHERE restaurant_type IS NOT NULL GROUP BY ALL
    ) QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY amount DESC, name, top_type) = 1
), sizes AS (
    SELECT filter_id, count(date) AS records
    FROM dashboard_filters LEFT JOIN matched USING (filter_id) GROUP BY filter_id
)
SELECT * FROM sizes
LEFT JOIN types USING (filter_id) LEFT JOIN weekdays USING (filter_id)
LEFT JOIN pairs USING (filter_id)
CROSS JOIN (SELECT min(date) AS min_date, max(date) AS max_date FROM {{sales}})
