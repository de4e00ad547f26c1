WITH observations AS (
    SELECT restaurant_type AS k, quantity_sold AS value
    FROM {{sales}} WHERE restaurant_type IS NOT NULL AND quantity_sold IS NOT NULL
)
SELECT k AS restaurant_type, * EXCLUDE (k) FROM {{box}}
