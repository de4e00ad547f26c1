WITH observations AS (
    SELECT 0 AS k, 0 AS factor, restaurant_type AS level, quantity_sold AS value FROM {{sales}}
    UNION ALL SELECT 0, 0, NULL, NULL
)
SELECT group_count, n, f, p_value, significant, best_level AS best_type FROM {{anova}}
