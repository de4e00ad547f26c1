WITH weekdays AS (
    SELECT dayname(DATE '2024-01-01' + i::INT) AS day_of_week, i::INT + 1 AS day_number
    FROM range(7) AS t(i)
), amounts AS (
    SELECT dayname(date) AS day_of_week, coalesce(sum(sales), 0)::DOUBLE AS sales
    FROM {{sales}} GROUP BY ALL
)
SELECT * FROM weekdays LEFT JOIN amounts USING (day_of_week)
