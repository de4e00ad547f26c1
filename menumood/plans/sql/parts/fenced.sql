-- The rows of "observations" (k, value, ...) with the exact quartiles and fences of their k.
WITH sorted AS (
    SELECT k, list(value::DECIMAL(28, 4) ORDER BY value) AS v, count(*) - 1 AS m
    FROM observations GROUP BY k
), quartiles AS (
    SELECT k, list_transform([m, 2 * m, 3 * m], lambda i:
        (v[i // 4 + 1] * (4 - i % 4)::INT + v[(i + 3) // 4 + 1] * (i % 4)::INT) * 0.25) AS q
    FROM sorted
)
SELECT *, q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
FROM observations JOIN quartiles USING (k)
