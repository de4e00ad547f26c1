WITH series AS (SELECT 0 AS k, * FROM {{daily}} UNION ALL BY NAME SELECT 0 AS k)
FROM {{correlation}}
