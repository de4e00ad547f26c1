SELECT * REPLACE (actual_selling_price::DOUBLE AS actual_selling_price, sales::DOUBLE AS sales)
FROM {{enriched}} ORDER BY ALL NULLS LAST LIMIT 5
