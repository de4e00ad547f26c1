WITH records AS (FROM {{sales}} UNION ALL BY NAME SELECT NULL AS date),
observations AS (SELECT 0 AS k, factor, level, sales AS value FROM {{levels}})
SELECT factor, group_count, n, f, p_value, significant FROM {{anova}}
