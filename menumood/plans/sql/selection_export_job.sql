SELECT * REPLACE (actual_selling_price::DOUBLE AS actual_selling_price, sales::DOUBLE AS sales),
    dayname(date) AS day_of_week, monthname(date) AS month, year(date)::INT AS year,
    week(date)::INT AS week
FROM {{matched}}
