WITH records AS {{sales}}, types AS (
    SELECT restaurant_type, avg(quantity_sold) AS mean_units,
        stddev_samp(quantity_sold) AS std_units
    FROM records WHERE restaurant_type IS NOT NULL GROUP BY ALL
), ends AS (
    SELECT first(restaurant_type ORDER BY mean_units DESC, restaurant_type) AS best,
        first(restaurant_type ORDER BY mean_units, restaurant_type) AS worst
    FROM types WHERE mean_units IS NOT NULL
)
SELECT restaurant_type,
    row_number() OVER (ORDER BY mean_units DESC NULLS LAST, restaurant_type)::INT AS rank,
    mean_units, std_units,
    restaurant_type IS NOT DISTINCT FROM (SELECT best FROM ends) AS is_best,
    restaurant_type IS NOT DISTINCT FROM (SELECT worst FROM ends) AS is_worst,
    (SELECT avg(quantity_sold) FROM records) AS global_mean
FROM types
