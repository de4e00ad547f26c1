SELECT measure, n, slope, intercept, r2 FROM {{overall_correlation}}
