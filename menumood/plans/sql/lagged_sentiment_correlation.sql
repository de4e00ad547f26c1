WITH series AS (
    SELECT k, coalesce(earlier.sentiment, 0) AS sentiment, quantity_sold, sales
    FROM (SELECT *, unnest(range(15))::INT AS k FROM {{daily}}) AS today
    LEFT JOIN {{social}} AS earlier ON earlier.date = today.date - k
    UNION ALL BY NAME SELECT unnest(range(15))::INT AS k
)
SELECT measure, k AS lag_days, n, r, p AS p_value, r IS NOT NULL
    AND row_number() OVER (PARTITION BY measure ORDER BY abs(r) DESC NULLS LAST, k) = 1 AS strongest
FROM {{correlation}}
