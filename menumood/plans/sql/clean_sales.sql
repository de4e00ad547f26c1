SELECT * EXCLUDE (received_at)
    REPLACE (actual_selling_price::DOUBLE AS actual_selling_price, sales::DOUBLE AS sales)
FROM {{sales}}
