WITH observations AS (
    SELECT *, restaurant_type AS k, quantity_sold AS value
    FROM {{sales}} WHERE restaurant_type IS NOT NULL AND quantity_sold IS NOT NULL
)
SELECT date, restaurant_id, restaurant_type, menu_item_name, quantity_sold,
    IF(value < low, 'low', 'high') AS side, IF(value < low, low, high)::DOUBLE AS fence
FROM {{fenced}} WHERE value < low OR value > high
