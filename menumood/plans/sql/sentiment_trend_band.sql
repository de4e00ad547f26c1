WITH points AS (
    SELECT date, sentiment, unnest(['quantity_sold', 'sales']) AS measure,
        unnest([quantity_sold::DOUBLE, sales]) AS actual
    FROM {{daily}}
), fits AS (
    SELECT *, intercept + slope * sentiment AS fitted,
        (sentiment - avg(sentiment) OVER (PARTITION BY measure)) ** 2 AS distance
    FROM points JOIN {{overall_correlation}} USING (measure)
), margins AS (
    SELECT *, IF(n > 2, 1.96 * sqrt(sum((actual - fitted) ** 2) OVER line / (n - 2))
        * sqrt(1 / n + distance / sum(distance) OVER line), NULL) AS margin
    FROM fits WINDOW line AS (PARTITION BY measure)
)
SELECT measure, date, sentiment, actual, fitted, fitted - margin AS band_low,
    fitted + margin AS band_high
FROM margins
