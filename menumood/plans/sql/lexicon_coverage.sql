SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS posts,
    count(post_text) AS with_text, count(*) FILTER (hits > 0) AS scored,
    count(*) FILTER (post_sentiment > 1e-12) AS positive,
    count(*) FILTER (post_sentiment < -1e-12) AS negative,
    scored / nullif(with_text, 0) AS coverage
FROM {{scored}} GROUP BY month_start
