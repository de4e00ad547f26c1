WITH social_posts AS (
    SELECT '2024-01-01' AS date, post_text, rating FROM rated_posts WHERE post_text IS NOT NULL
), judged AS (
    SELECT *, IF(abs(post_sentiment) > 1e-12, sign(post_sentiment), 0) AS predicted FROM {{scored}}
), cells AS (
    SELECT rating::INT AS rating, predicted::INT AS predicted, count(post_text) AS posts,
        count(post_text) FILTER (hits = 0) AS unscored_posts,
        round(favg(post_sentiment), 12) AS mean_score
    FROM range(-1, 2) AS r (rating) CROSS JOIN range(-1, 2) AS p (predicted)
    LEFT JOIN judged USING (rating, predicted) GROUP BY ALL
)
SELECT *, posts / nullif(sum(posts) OVER (PARTITION BY rating), 0) AS rating_share,
    posts / nullif(sum(posts) OVER (PARTITION BY predicted), 0) AS predicted_share
FROM cells
