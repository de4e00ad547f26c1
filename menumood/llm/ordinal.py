"""Cumulative-link ordinal regression (McCullagh, 1980) on binary features.

A row's score is the sum of its feature weights, which are shared across all grades. The
probability that its grade exceeds the k-th grade is the sigmoid of the score minus the k-th
ordered threshold.
"""

from collections.abc import Callable

import numpy as np

from menumood.llm.arrays import Ragged

# The L1 penalty stops the many spurious features of a long text from accumulating.
LASSO, RIDGE = 0.5, 0.01
# The absolute value is smoothed within this distance of 0 to make it differentiable there.
_ROUNDING_TOLERANCE = 0.01
_MAX_STEPS, _MEMORY, _TOLERANCE = 2000, 10, 1e-5


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade >= k), with one row per score and one column per grade k."""
    return _sigmoid(scores[:, None] - np.append(-np.inf, thresholds))


def _params_to_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (first threshold, then log gaps) to ordered thresholds."""
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def regularised_loss(
    params: np.ndarray, rows: Ragged, grades: np.ndarray, n_features: int
) -> tuple[float, np.ndarray]:
    """Return the loss and gradient at ``params``: feature weights, then threshold parameters."""
    weights = params[:n_features]
    threshold_params = params[n_features:]
    cutpoints = np.concatenate(
        [[-np.inf], _params_to_thresholds(threshold_params), [np.inf]]
    )
    scores = Ragged(weights.take(rows.values), rows.bounds).sums()
    lower_margin = scores - cutpoints[grades]
    upper_margin = cutpoints[grades + 1] - scores
    # P(grade) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)), a form that
    # avoids catastrophic cancellation.
    gaps = np.diff(cutpoints)[grades]
    loss = np.sum(
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(-np.expm1(-gaps))
    )
    prob_lower = _sigmoid(-lower_margin)
    prob_higher = _sigmoid(-upper_margin)
    gap_term = np.exp(-gaps) / -np.expm1(-gaps)
    weight_grad = np.bincount(
        rows.values, np.repeat(prob_higher - prob_lower, rows.sizes()), n_features
    )
    cutpoint_grad = np.bincount(grades, prob_lower + gap_term, len(cutpoints))
    cutpoint_grad -= np.bincount(grades + 1, prob_higher + gap_term, len(cutpoints))
    threshold_param_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.append(
        1, np.exp(threshold_params[1:])
    )
    smooth_abs = np.hypot(weights, _ROUNDING_TOLERANCE)
    loss += LASSO * np.sum(smooth_abs - _ROUNDING_TOLERANCE) + RIDGE / 2 * np.sum(
        weights**2
    )
    return loss, np.append(
        weight_grad + LASSO * weights / smooth_abs + RIDGE * weights,
        threshold_param_grad,
    )


def fit(
    rows: Ragged, grades: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return fitted weights, thresholds and a convergence flag; all grades 0, 1, ... must occur."""
    cumulative_probs = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [
            np.zeros(n_features),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    rows_per_param = np.append(
        np.bincount(rows.values, minlength=n_features),
        [len(grades)] * len(cumulative_probs),
    )
    scale = 1 / (rows_per_param + 1000)
    params, converged = _minimise_lbfgs(
        lambda x: regularised_loss(x, rows, grades, n_features), initial_params, scale
    )
    return params[:n_features], _params_to_thresholds(params[n_features:]), converged


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, scale: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Minimise ``objective`` with L-BFGS; ``scale`` is the initial inverse Hessian diagonal."""
    loss, gradient = objective(params)
    history = []
    for _ in range(_MAX_STEPS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = direction * scale
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        step = direction / max(1, np.abs(direction).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * loss:
            return params, True
        if step @ grad_diff > 0:
            history = [*history[1 - _MEMORY :], (step, grad_diff)]
            scale = scale * (step @ grad_diff) / (grad_diff @ (scale * grad_diff))
    return params, False
