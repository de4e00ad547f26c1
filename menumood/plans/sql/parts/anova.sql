-- One-way ANOVA of "observations" (k, factor, level, value) for each k and factor.
WITH usable AS (
    SELECT k, factor, level, value::DOUBLE AS value,
        favg(value::DOUBLE) OVER (PARTITION BY k, factor, level) AS group_mean,
        favg(value::DOUBLE) OVER (PARTITION BY k, factor) AS grand_mean,
        value <> min(value) OVER (PARTITION BY k, factor, level) AS differs
    FROM observations WHERE level IS NOT NULL AND value IS NOT NULL
), statistics AS (
    SELECT k, factor, count(DISTINCT level) AS group_count, count(value) AS n,
        group_count - 1 AS d1, n - group_count AS d2,
        CASE WHEN d1 > 0 AND bool_or(differs) THEN
            (fsum((group_mean - grand_mean) ** 2) / d1) / (fsum((value - group_mean) ** 2) / d2)
        END AS ratio,
        IF(ratio < 1e-12, 0, ratio) AS f,
        first(level ORDER BY round(group_mean, 10) DESC, level) AS highest
    FROM (SELECT DISTINCT k, factor FROM observations) LEFT JOIN usable USING (k, factor)
    GROUP BY k, factor
)
SELECT k, factor, group_count, n, f, p_value, coalesce(p_value < 0.05, false) AS significant,
    IF(significant, highest, NULL) AS best_level
FROM {{f_tail}}
