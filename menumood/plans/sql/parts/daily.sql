SELECT date, coalesce(sum(sales), 0)::DOUBLE AS sales,
    coalesce(sum(quantity_sold), 0)::BIGINT AS quantity_sold, any_value(sentiment) AS sentiment
FROM {{enriched}} GROUP BY date
