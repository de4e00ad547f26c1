WITH records AS {{matched}}, observations AS (
    SELECT struct_pack(filter_id, factor, level) AS k, sales AS value
    FROM {{levels}} WHERE level IS NOT NULL AND sales IS NOT NULL
)
SELECT k.filter_id, k.factor, k.level, * EXCLUDE (k) FROM {{box}}
