-- The gap-free daily series of "records" (k, date, quantity_sold, sales) for each k.
WITH days AS (
    SELECT k, date, coalesce(sum(quantity_sold), 0)::BIGINT AS quantity_sold,
        coalesce(sum(sales), 0)::DOUBLE AS sales
    FROM records GROUP BY k, date
), calendar AS (
    SELECT k, min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date FROM days GROUP BY k
)
SELECT c.k, c.date, c.date = d.date AS observed, quantity_sold, sales,
    IF(10 * row_number() OVER (PARTITION BY c.k ORDER BY c.date)
        <= 9 * count(*) OVER (PARTITION BY c.k), 'train', 'test') AS split
FROM calendar AS c ASOF JOIN days AS d ON c.k = d.k AND c.date >= d.date
