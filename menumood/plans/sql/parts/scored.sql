-- Dated posts with their scores.
WITH words AS (
    SELECT post_text, kind, weight,
        lag(kind) OVER text AS kind_1, lag(weight) OVER text AS weight_1,
        lag(kind, 2) OVER text AS kind_2, lead(token) OVER text AS next_token
    FROM {{tokens}}
    LEFT JOIN (FROM sentiment_lexicon WHERE kind = 'negator' OR isfinite(weight)) ON token = term
    WINDOW text AS (PARTITION BY post_text ORDER BY place)
), scores AS (
    SELECT post_text, count(*) AS hits, avg(greatest(-1, least(1, weight
        * IF(kind_1 = 'intensifier', weight_1, 1)
        * IF(kind_1 = 'negator' OR (kind_1 = 'intensifier' AND kind_2 = 'negator'), -0.5, 1)
        * IF(next_token = '!', 1.25, 1)))) AS score
    FROM words WHERE kind = 'polar' GROUP BY post_text
)
SELECT posts.*, coalesce(score, 0) AS post_sentiment, coalesce(hits, 0) AS hits
FROM {{posts}} AS posts LEFT JOIN scores USING (post_text)
