WITH findings AS (
    SELECT 'item_sentiment_correlation' AS family, menu_item_name AS subject, measure AS variable,
        p_value
    FROM {{item_sentiment_correlation}}
    UNION ALL SELECT 'item_promotion_effect', menu_item_name, 'has_promotion', p_value
    FROM {{item_promotion_effect}}
    UNION ALL SELECT 'restaurant_revenue_anova', restaurant_id::VARCHAR, factor, p_value
    FROM {{restaurant_revenue_anova}}
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY family) AS tests,
        row_number() OVER (PARTITION BY family ORDER BY p_value) AS place
    FROM findings WHERE p_value IS NOT NULL
)
SELECT * EXCLUDE (place),
    min(tests * p_value / place) OVER (PARTITION BY family ORDER BY place DESC) AS adjusted_p,
    p_value < 0.05 AS significant, adjusted_p < 0.05 AS confirmed
FROM ranked
