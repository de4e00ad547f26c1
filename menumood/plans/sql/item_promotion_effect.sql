WITH observations AS (
    SELECT menu_item_name AS k, 0 AS factor, has_promotion AS level, quantity_sold AS value
    FROM {{sales}}
    WHERE menu_item_name IS NOT NULL AND quantity_sold IS NOT NULL AND has_promotion IN (0, 1)
), sides AS (
    SELECT k, count(*) FILTER (level = 0) AS n_plain, avg(value) FILTER (level = 0) AS mean_plain,
        count(*) FILTER (level = 1) AS n_promoted, avg(value) FILTER (level = 1) AS mean_promoted
    FROM observations GROUP BY k
)
SELECT k AS menu_item_name, n_plain, mean_plain, n_promoted, mean_promoted, f, p_value, significant
FROM sides JOIN {{anova}} USING (k) WHERE n_plain > 0 AND n_promoted > 0
