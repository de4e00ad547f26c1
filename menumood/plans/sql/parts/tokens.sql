-- The tokens of each distinct text, with their places.
SELECT post_text, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
FROM (
    SELECT post_text, regexp_extract_all(lower(post_text), '\p{L}+|!|\p{So}') AS tokens
    FROM (SELECT DISTINCT post_text FROM social_posts)
)
