-- Adds p_value to "statistics" (f, d1, d2), by the continued fraction of the incomplete beta
-- function (Abramowitz and Stegun, 26.5.8).
WITH beta AS (
    SELECT *, d2 / (d2 + d1 * f) > (d2 / 2 + 1) / (d1 / 2 + d2 / 2 + 2) AS swapped,
        IF(swapped, d1 * f, d2) / (d2 + d1 * f) AS z,
        IF(swapped, d1, d2) / 2 AS a, IF(swapped, d2, d1) / 2 AS b
    FROM statistics
), tails AS (
    SELECT *, CASE WHEN z = 0 THEN 0 WHEN z > 0 AND a > 0 AND b > 0 THEN
        exp(a * ln(z) + b * ln(1 - z) - ln(a) + lgamma(a + b) - lgamma(a) - lgamma(b))
        / list_reduce([1.0::DOUBLE] || list_transform(range(600, 0, -1), lambda i:
            z * IF(i % 2 = 1, -(a + i // 2) * (a + b + i // 2), (i // 2) * (b - i // 2))
            / ((a + i - 1) * (a + i))), lambda rest, term: 1 + term / rest) END AS area,
        IF(swapped, 1 - area, area) AS tail
    FROM beta
)
SELECT *, IF(tail < 1e-300, 0, tail) AS p_value FROM tails
