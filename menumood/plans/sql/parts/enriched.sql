SELECT s.*, coalesce(sentiment, 0) AS sentiment, coalesce(num_posts, 0) AS num_posts
FROM {{sales}} AS s LEFT JOIN {{social}} USING (date)
