WITH records AS (FROM {{matched}} UNION ALL BY NAME SELECT filter_id FROM dashboard_filters),
observations AS (SELECT filter_id AS k, factor, level, sales AS value FROM {{levels}})
SELECT k AS filter_id, * EXCLUDE (k) FROM {{anova}}
