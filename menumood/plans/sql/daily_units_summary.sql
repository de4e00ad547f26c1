WITH days AS (
    SELECT date, coalesce(sum(quantity_sold), 0)::BIGINT AS units FROM {{sales}} GROUP BY date
)
SELECT count(*) AS days, avg(units) AS mean_units, stddev_samp(units) AS std_units,
    first(date ORDER BY units DESC, date) AS peak_date, max(units) AS peak_units,
    first(date ORDER BY units, date) AS trough_date, min(units) AS trough_units
FROM days
