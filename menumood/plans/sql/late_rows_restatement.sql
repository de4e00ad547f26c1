WITH days AS (
    SELECT date, count(*) AS records, count(*) FILTER (late) AS late_records,
        coalesce(sum(sales) FILTER (NOT late), 0)::DOUBLE AS on_time_sales,
        coalesce(sum(sales), 0)::DOUBLE AS sales, any_value(sentiment) AS sentiment
    FROM (SELECT *, coalesce(received_at::DATE > date + 1, false) AS late FROM {{enriched}})
    GROUP BY date
), prompt AS (
    SELECT date, favg(post_sentiment) AS score FROM {{scored}}
    WHERE received_at IS NULL OR received_at::DATE <= date + 1 GROUP BY date
)
SELECT date, records, late_records, on_time_sales, sales, coalesce(score, 0) AS on_time_sentiment,
    sentiment
FROM days LEFT JOIN prompt USING (date)
