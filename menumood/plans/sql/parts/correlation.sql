-- Correlation tests and lines of "series" (k, sentiment, quantity_sold, sales) for each k.
WITH points AS (
    SELECT k, sentiment AS x, unnest(['quantity_sold', 'sales']) AS measure,
        unnest([quantity_sold::DOUBLE, sales::DOUBLE]) AS y
    FROM series
), statistics AS (
    SELECT k, measure, count(x) AS n,
        max(x) - min(x) > 1e-9 * greatest(1, abs(max(x)), abs(min(x)))
            AND max(y) - min(y) > 1e-9 * greatest(1, abs(max(y)), abs(min(y))) AS defined,
        IF(defined, round(corr(x, y), 12), NULL) AS r,
        IF(defined, regr_slope(y, x), NULL) AS slope,
        IF(defined, regr_intercept(y, x), NULL) AS intercept,
        IF(defined, regr_r2(y, x), NULL) AS r2,
        1 AS d1, n - 2 AS d2, IF(abs(r) < 1, r * r * d2 / (1 - r * r), NULL) AS f
    FROM points GROUP BY k, measure
)
SELECT k, measure, n, r,
    CASE WHEN r IS NULL THEN NULL WHEN n = 2 THEN 1 WHEN abs(r) = 1 THEN 0 ELSE p_value END AS p,
    CASE WHEN abs(r) > 0.7 THEN 'very_strong' WHEN abs(r) > 0.5 THEN 'strong'
        WHEN abs(r) > 0.3 THEN 'moderate' WHEN abs(r) > 0.1 THEN 'weak'
        WHEN r IS NOT NULL THEN 'negligible' END AS strength,
    CASE WHEN r > 0 THEN 'positive' WHEN r <= 0 THEN 'negative' END AS direction,
    coalesce(p < 0.05, false) AS significant,
    coalesce(IF(measure = 'sales', abs(r) > 0.5, abs(r) > 0.3 AND significant), false) AS matters,
    slope, intercept, r2
FROM {{f_tail}}
