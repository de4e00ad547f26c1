SELECT 'sales' AS source, coalesce(trim(date, ' '), '') AS raw_date, count(*) AS records,
    coalesce(sum(actual_selling_price::DECIMAL(38, 4) * quantity_sold), 0)::DOUBLE AS lost_sales
FROM menu_sales WHERE {{day}} IS NULL GROUP BY raw_date
UNION ALL
SELECT 'posts', coalesce(trim(date, ' '), '') AS raw_date, count(*), NULL
FROM social_posts WHERE {{day}} IS NULL GROUP BY raw_date
