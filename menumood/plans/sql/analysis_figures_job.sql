SELECT 'type_stats' AS figure, restaurant_type AS label, NULL::DATE AS date,
    unnest(['n', 'mean_units', 'std_units', 'sales']) AS metric,
    unnest([n, mean_units, std_units, sales]) AS value
FROM {{type_unit_stats}}
UNION ALL
SELECT 'type_box', restaurant_type, NULL,
    unnest(['n', 'q1', 'median', 'q3', 'low_whisker', 'high_whisker', 'outliers', 'global_mean']),
    unnest([n, q1, median, q3, low_whisker, high_whisker, outliers, global_mean])
FROM {{units_box_by_type}} JOIN {{type_unit_ranking}} USING (restaurant_type)
UNION ALL
SELECT 'trend_band', measure, date,
    unnest(['sentiment', 'actual', 'fitted', 'band_low', 'band_high']),
    unnest([sentiment, actual, fitted, band_low, band_high])
FROM {{sentiment_trend_band}}
