WITH offered AS (
    SELECT DISTINCT unnest(['restaurant_id', 'restaurant_type', 'meal_type']) AS dimension,
        unnest([restaurant_id::VARCHAR, restaurant_type, meal_type]) AS value
    FROM {{sales}}
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value)::INT AS position
FROM offered WHERE value IS NOT NULL
