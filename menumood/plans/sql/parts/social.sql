SELECT date, favg(post_sentiment) AS sentiment, count(post_text) AS num_posts
FROM {{scored}} GROUP BY date
