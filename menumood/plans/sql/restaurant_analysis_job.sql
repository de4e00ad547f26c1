WITH records AS (FROM {{enriched}} WHERE restaurant_id IS NOT NULL), series AS (
    SELECT restaurant_id AS k, date, any_value(sentiment) AS sentiment,
        coalesce(sum(sales), 0) AS sales, coalesce(sum(quantity_sold), 0) AS quantity_sold
    FROM records GROUP BY restaurant_id, date
), trends AS (
    SELECT k, count(*) AS days, avg(quantity_sold) AS mean_units,
        stddev_samp(quantity_sold) AS std_units,
        first(date ORDER BY quantity_sold DESC, date) AS peak_date,
        first(date ORDER BY quantity_sold, date) AS trough_date
    FROM series GROUP BY k
), months AS (
    SELECT k, first(m ORDER BY mean DESC, m) FILTER (mean IS NOT NULL)::INT AS best_month
    FROM (SELECT restaurant_id AS k, month(date) AS m, avg(quantity_sold) AS mean
        FROM records GROUP BY ALL)
    GROUP BY k
), tests AS {{correlation}}
SELECT k AS restaurant_id, days, mean_units, std_units, peak_date, trough_date, u.r AS r_units,
    u.p AS p_units, s.r AS r_sales, s.p AS p_sales, u.matters AS related, best_month
FROM trends JOIN months USING (k) JOIN tests AS u USING (k) JOIN tests AS s USING (k)
WHERE u.measure = 'quantity_sold' AND s.measure = 'sales'
