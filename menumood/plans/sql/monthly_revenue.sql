SELECT date_trunc('month', date)::DATE AS month_start, coalesce(sum(sales), 0)::DOUBLE AS sales
FROM {{sales}} GROUP BY ALL
