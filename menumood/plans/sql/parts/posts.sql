-- Dated posts.
SELECT * FROM (SELECT * REPLACE ({{day}} AS date) FROM social_posts) WHERE date IS NOT NULL
