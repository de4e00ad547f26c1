SELECT first(restaurant_type ORDER BY amount DESC, restaurant_type) AS best_type,
    max(amount)::DOUBLE AS best_sales,
    last(restaurant_type ORDER BY amount DESC, restaurant_type) AS worst_type,
    min(amount)::DOUBLE AS worst_sales, (max(amount) - min(amount))::DOUBLE AS gap
FROM {{type_revenue}} HAVING count(*) > 0
