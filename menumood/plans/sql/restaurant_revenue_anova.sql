WITH records AS {{sales}}, observations AS (
    SELECT restaurant_id AS k, factor, level, sales AS value
    FROM {{levels}} WHERE restaurant_id IS NOT NULL AND factor <> 'restaurant_type'
)
SELECT k AS restaurant_id, * EXCLUDE (k) FROM {{anova}}
