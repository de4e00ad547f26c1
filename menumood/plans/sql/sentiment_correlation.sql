SELECT measure, n, r, p AS p_value, strength, direction, significant, matters
FROM {{overall_correlation}}
