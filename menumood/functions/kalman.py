"""One-step-ahead predictions for a given ARIMA model, run inside Spark tasks."""

import numpy as np


def predict_one_step_ahead(values, ar, ma, d):
    """Return each day's one-step-ahead prediction and its variance, assuming unit noise variance.

    Uses a Kalman filter with stationary initialization, so both are exact even for short series.
    The first ``d`` days are lost to differencing and are returned as NaN.
    """
    state_dim = max(len(ar), len(ma) + 1)
    transition = np.eye(state_dim, k=1)
    transition[: len(ar), 0] = ar
    noise_loading = np.r_[1, ma, np.zeros(state_dim - len(ma) - 1)]
    noise_cov = np.outer(noise_loading, noise_loading)
    state_cov = np.linalg.solve(
        np.eye(state_dim**2) - np.kron(transition, transition), noise_cov.ravel()
    )
    state = np.zeros(state_dim)
    state_cov = state_cov.reshape(state_dim, state_dim)
    predictions, variances = np.full((2, len(values)), np.nan)
    for day, diff_value in enumerate(np.diff(values, d), d):
        innovation = diff_value - state[0]
        gain = state_cov[0] / state_cov[0, 0]
        predictions[day], variances[day] = values[day] - innovation, state_cov[0, 0]
        state = transition @ (state + gain * innovation)
        state_cov = (
            transition @ (state_cov - np.outer(state_cov[:, 0], gain)) @ transition.T
            + noise_cov
        )
    return predictions, variances
