SELECT restaurant_type, coalesce(sum(sales), 0) AS amount,
    coalesce(sum(quantity_sold), 0)::BIGINT AS units
FROM {{sales}} WHERE restaurant_type IS NOT NULL GROUP BY restaurant_type
