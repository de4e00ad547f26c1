WITH records AS (SELECT restaurant_id AS k, * FROM {{sales}} WHERE restaurant_id IS NOT NULL)
SELECT k AS restaurant_id, * EXCLUDE (k) FROM {{regular}}
