SELECT restaurant_type,
    first(strftime(make_date(2024, m, 1), '%b') ORDER BY mean_units DESC, m)
        FILTER (mean_units IS NOT NULL) AS month,
    max(mean_units) AS mean_units
FROM {{type_months}} GROUP BY restaurant_type
