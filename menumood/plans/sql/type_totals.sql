SELECT restaurant_type, row_number() OVER (ORDER BY amount DESC, restaurant_type)::INT AS rank,
    amount::DOUBLE AS sales, units AS quantity_sold
FROM {{type_revenue}}
