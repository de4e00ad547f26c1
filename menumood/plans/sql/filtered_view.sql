SELECT * EXCLUDE (received_at)
    REPLACE (actual_selling_price::DOUBLE AS actual_selling_price, sales::DOUBLE AS sales)
FROM {{enriched}}
WHERE date BETWEEN '2024-01-01' AND '2025-03-31' AND restaurant_id::VARCHAR = '7'
    AND restaurant_type = 'Cantina' AND meal_type = 'Dinner' AND has_promotion = 1
