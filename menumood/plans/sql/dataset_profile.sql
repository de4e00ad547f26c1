SELECT 'menu_sales' AS dataset, (SELECT count(*) FROM menu_sales) AS records, 10 AS column_count,
    count(*) AS dated_records, min(date) AS min_date, max(date) AS max_date
FROM {{sales}}
UNION ALL
SELECT 'social_posts', (SELECT count(*) FROM social_posts), 3, count(*), min(date), max(date)
FROM {{posts}}
UNION ALL
SELECT 'enriched', count(*), 13, count(*), min(date), max(date) FROM {{enriched}}
