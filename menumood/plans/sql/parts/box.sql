SELECT k, count(*) AS n, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS median, q[3]::DOUBLE AS q3,
    min(value::DOUBLE) FILTER (value BETWEEN low AND high) AS low_whisker,
    max(value::DOUBLE) FILTER (value BETWEEN low AND high) AS high_whisker,
    count(*) FILTER (value NOT BETWEEN low AND high) AS outliers
FROM {{fenced}} GROUP BY k, q
