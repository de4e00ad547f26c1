WITH counts AS (
    SELECT token, count(*) AS posts, count(*) FILTER (hits = 0) AS unscored_posts
    FROM {{scored}} JOIN (SELECT DISTINCT post_text, token FROM {{tokens}}) USING (post_text)
    WHERE token <> '!' AND token NOT IN (SELECT term FROM sentiment_lexicon)
    GROUP BY token
)
SELECT token, row_number() OVER (ORDER BY unscored_posts DESC, posts DESC, token)::INT AS rank,
    posts, unscored_posts
FROM counts QUALIFY rank <= 100
