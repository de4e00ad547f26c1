-- Dated sales with their exact revenue.
SELECT * FROM (
    SELECT * REPLACE ({{day}} AS date),
        actual_selling_price::DECIMAL(38, 4) * quantity_sold AS sales
    FROM menu_sales
) WHERE date IS NOT NULL
