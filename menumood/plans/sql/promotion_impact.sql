SELECT has_promotion,
    CASE has_promotion WHEN 0 THEN 'Without promotion' WHEN 1 THEN 'With promotion' END AS label,
    coalesce(sum(sales), 0)::DOUBLE AS sales,
    coalesce(sum(quantity_sold), 0)::BIGINT AS quantity_sold
FROM {{sales}} WHERE has_promotion IS NOT NULL GROUP BY has_promotion
