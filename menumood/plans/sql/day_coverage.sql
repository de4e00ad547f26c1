WITH counts AS (
    FROM (SELECT date, count(*) AS sold FROM {{sales}} GROUP BY date)
    FULL JOIN (SELECT date, count(*) AS posted FROM {{posts}} GROUP BY date) USING (date)
), calendar AS (
    SELECT min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date FROM counts
)
SELECT date, coalesce(sold, 0) AS sale_records, coalesce(posted, 0) AS post_records,
    CASE WHEN sold > 0 AND posted > 0 THEN 'both' WHEN sold > 0 THEN 'sales_only'
        WHEN posted > 0 THEN 'posts_only' ELSE 'neither' END AS status
FROM calendar LEFT JOIN counts USING (date)
