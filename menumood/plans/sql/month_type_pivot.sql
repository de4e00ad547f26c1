WITH types AS (
    SELECT restaurant_type, map_from_entries(list((m, mean_units))) AS means
    FROM {{type_months}} GROUP BY restaurant_type
), cells AS (
    SELECT restaurant_type,
        list_transform(range(1, 13), lambda m: IF(map_contains(means, m), means[m], 0)) AS c
    FROM types
)
SELECT restaurant_type, c[1] AS january, c[2] AS february, c[3] AS march, c[4] AS april,
    c[5] AS may, c[6] AS june, c[7] AS july, c[8] AS august, c[9] AS september, c[10] AS october,
    c[11] AS november, c[12] AS december
FROM cells
