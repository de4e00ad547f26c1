"""Huber linear regression for a single daily series, run inside Spark tasks."""

import numpy as np

MAX_ITERATIONS = 500


def fit(x, y, threshold):
    """Fit by iteratively reweighted least squares; return ``(loss, slope, intercept, converged)``.

    The loss is convex and each iteration reduces it, so the fit has converged once it stops
    decreasing.
    """
    weights = np.ones(len(x))
    best_fit = (np.inf, np.nan, np.nan)
    for _ in range(MAX_ITERATIONS):
        x_mean = weights @ x / weights.sum()
        y_mean = weights @ y / weights.sum()
        weighted_dx = weights * (x - x_mean)
        slope = weighted_dx @ (y - y_mean) / (weighted_dx @ (x - x_mean))
        abs_residuals = np.abs(y - y_mean - slope * (x - x_mean))
        clipped_residuals = np.minimum(abs_residuals, threshold)
        loss = clipped_residuals @ (abs_residuals - clipped_residuals / 2)
        if not loss < best_fit[0]:
            break
        best_fit = (loss, slope, y_mean - slope * x_mean)
        if loss == 0:
            break
        weights = threshold / np.maximum(abs_residuals, threshold)
    else:
        return *best_fit, False
    return *best_fit, True
