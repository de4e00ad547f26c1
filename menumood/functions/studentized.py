"""Quantiles of the studentized range distribution, which neither Spark nor NumPy provides."""

import math

import numpy as np

# Both integrands are smooth and vanish at the endpoints, so a uniform grid converges fastest.
_NORMAL_GRID = np.arange(-9, 9, 0.1)
_BISECTION_STEPS = 45
_erfc = np.vectorize(math.erfc)


def _normal_cdf(z):
    return _erfc(-z / math.sqrt(2)) / 2


def studentized_range_quantile(level, num_groups, df):
    """Return the ``level`` quantile of the studentized range for ``num_groups`` groups.

    The standard deviation estimate has ``df`` degrees of freedom. The CDF is integrated over the
    logarithm of that estimate and inverted by bisection.
    """
    log_scale_std = 1 / math.sqrt(2 * df)
    log_scales = np.arange(
        -9 * log_scale_std - 25 / df,
        min(9 * log_scale_std, 3),
        min(log_scale_std / 2, 0.05),
    )
    scale_weights = np.exp(df * (log_scales - np.expm1(2 * log_scales) / 2))
    scales = np.exp(log_scales)[:, None]
    grid_cdf = _normal_cdf(_NORMAL_GRID)
    grid_weights = np.exp(-(_NORMAL_GRID**2) / 2)

    low, high = math.log(1e-3), math.log(1e5)
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        interval_probs = grid_cdf - _normal_cdf(_NORMAL_GRID - math.exp(mid) * scales)
        cdf = (
            num_groups
            * scale_weights
            @ interval_probs ** (num_groups - 1)
            @ grid_weights
            / (scale_weights.sum() * grid_weights.sum())
        )
        low, high = (mid, high) if cdf < level else (low, mid)
    return math.exp(high)
