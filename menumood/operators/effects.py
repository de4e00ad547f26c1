"""Estimate the effects of sentiment and promotion on units sold, with restaurant, item and month fixed effects.

This least-squares problem has one unknown per restaurant and per item, too many for one machine.
By the Frisch-Waugh-Lovell theorem, it only requires the cross products of the few remaining
variables after both sets of fixed effects are partialled out:

1. A single pass aggregates the records by restaurant, item and month.
2. Restaurant effects are group means, so they are removed by demeaning.
3. Item effects solve a sparse linear system, using the conjugate gradient method over the table of
   restaurant-item pairs. Each iteration runs a few joins and writes its state to shared storage.
4. Only the 15 x 15 cross-product matrix is collected to the driver.
"""

from collections.abc import Callable
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from menumood.operators.grouping import drop_null_keys, aggregate_by
from menumood.operators.skew import checkpoint_with_size, lookup_join, repeated_lookups
from menumood.sources.tables import write_table
from menumood.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    new_scratch_path,
    observe_metrics,
    run_concurrently,
)

TERMS = ("sentiment", "has_promotion")
TARGET = "quantity_sold"
MAX_ITERATIONS = 1000
# A variable's item effects have converged once its squared residual has shrunk by this factor.
CONVERGENCE_TOLERANCE = 1e-11
# A squared residual below this fraction of the sum of squares is treated as rounding noise.
NOISE_FLOOR = 1e-24
# A variable is collinear if the others leave less than this fraction of its sum of squares unexplained.
COLLINEARITY_TOLERANCE = 1e-9

_MEASURED_COLUMNS = (*TERMS, TARGET)
_MONTHS = range(1, 13)
# Vector columns hold one element per measured variable, followed by one per month indicator.
_NUM_VARIABLES = len(_MEASURED_COLUMNS) + len(_MONTHS)


def _array_expr(element_expr: Callable[[int], str]) -> str:
    return f"array({', '.join(element_expr(j) for j in range(_NUM_VARIABLES))})"


def _compute_sufficient_stats(enriched: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return sums per restaurant, item and month, and the cross-product matrix of the raw variables."""
    valid_promotion_rows = enriched.filter("has_promotion IN (0, 1)")
    valid_rows = drop_null_keys(
        valid_promotion_rows, "restaurant_id", "menu_item_name", TARGET
    )
    column_pairs = [
        (a, b) for a in _MEASURED_COLUMNS for b in _MEASURED_COLUMNS if a <= b
    ]

    def monthly_sum_exprs(column: str) -> str:
        return ", ".join(
            f"sum(IF(month = {month}, double({column}), 0))" for month in _MONTHS
        )

    cells, metrics = checkpoint_with_metrics(
        aggregate_by(
            valid_rows,
            [
                "restaurant_id AS restaurant",
                "menu_item_name AS item",
                "month(date) AS month",
            ],
            "count(*) AS n",
            *(f"sum(double({name})) AS {name}" for name in _MEASURED_COLUMNS),
            *(f"sum(double({a}) * {b}) AS {a}_{b}" for a, b in column_pairs),
        ),
        *(f"sum({a}_{b}) AS {a}_{b}" for a, b in column_pairs),
        *(
            f"array({monthly_sum_exprs(name)}) AS {name}"
            for name in ("n", *_MEASURED_COLUMNS)
        ),
    )
    measured_block = [
        [metrics[f"{min(a, b)}_{max(a, b)}"] for b in _MEASURED_COLUMNS]
        for a in _MEASURED_COLUMNS
    ]
    monthly_sums = np.array([metrics[name] for name in _MEASURED_COLUMNS], float)
    monthly_counts = np.diag(np.array(metrics["n"], float))
    cross_products = np.block(
        [
            [np.array(measured_block, float), monthly_sums],
            [monthly_sums.T, monthly_counts],
        ]
    )
    return cells, np.nan_to_num(cross_products)


def _dot_product_expr(a: str, b: str, divisor: str = "1") -> str:
    return _array_expr(lambda j: f"sum({a}[{j}] * {b}[{j}] / {divisor})")


def _step_update_expr(base: str, step_sizes: np.ndarray, direction: str) -> str:
    steps_expr = _array_expr(lambda j: f"{float(step_sizes[j])!r}D")
    return f"transform({base}, (value, j) -> value + {steps_expr}[j] * {direction}[j])"


def _solve_conjugate_gradient(
    items: DataFrame,
    apply_operator: Callable[[DataFrame], DataFrame],
    noise_floor: np.ndarray,
) -> DataFrame:
    """Solve ``A * effect = target`` for the item effects of all variables at once.

    ``apply_operator`` adds the product ``A * direction`` as the ``image`` column. The solver is
    preconditioned by the items' record counts ``n``. The dot products that determine the step size
    are observed while the state is written, so each iteration is a single Spark action.
    """
    scratch_path = new_scratch_path(items.sparkSession, "effects")
    scaled_residual = "transform(residual, value -> value / n)"
    state = items.selectExpr(
        "*", f"array_repeat(0D, {_NUM_VARIABLES}) AS effect", "target AS residual"
    ).selectExpr("*", f"{scaled_residual} AS direction")
    dot_products = {
        "error": _dot_product_expr("residual", "residual", "n"),
        "overlap": _dot_product_expr("residual", "image", "n"),
        "reach": _dot_product_expr("image", "image", "n"),
        "curvature": _dot_product_expr("direction", "image"),
    }
    threshold = None
    for iteration in range(MAX_ITERATIONS):
        state, metrics = observe_metrics(
            apply_operator(state),
            *(f"{e} AS {name}" for name, e in dot_products.items()),
        )
        state = write_table(state, f"{scratch_path}/{iteration % 2}")
        error, residual_dot_image, image_norm_sq, curvature = np.array(
            itemgetter(*dot_products)(metrics.get)
        )
        threshold = (
            CONVERGENCE_TOLERANCE * error + noise_floor
            if threshold is None
            else threshold
        )
        active = (error > threshold) & (curvature > 0)
        alpha = np.divide(error, curvature, out=np.zeros(_NUM_VARIABLES), where=active)
        new_error = np.maximum(
            error - 2 * alpha * residual_dot_image + alpha**2 * image_norm_sq, 0
        )
        beta = np.divide(new_error, error, out=np.zeros(_NUM_VARIABLES), where=active)
        state = state.selectExpr(
            "* EXCEPT (effect, residual, image)",
            f"{_step_update_expr('effect', alpha, 'direction')} AS effect",
            f"{_step_update_expr('residual', -alpha, 'image')} AS residual",
        ).selectExpr(
            "* EXCEPT (direction)",
            f"{_step_update_expr(scaled_residual, beta, 'direction')} AS direction",
        )
        if not (active & (new_error > threshold)).any():
            return state
    raise RuntimeError(f"item effects did not converge in {MAX_ITERATIONS} steps")


def _compute_explained_cross_products(
    cells: DataFrame, sum_squares: np.ndarray
) -> np.ndarray:
    """Return the part of the cross-product matrix explained by restaurant and item fixed effects."""
    variable_exprs = [
        *_MEASURED_COLUMNS,
        *(f"IF(month = {month}, n, 0)" for month in _MONTHS),
    ]
    by_restaurant = aggregate_by(
        cells,
        ["restaurant"],
        _array_expr(lambda j: f"sum(double({variable_exprs[j]}))") + " AS total",
        _array_expr(lambda j: f"sum(double({variable_exprs[j]})) / sum(n)")
        + " AS mean",
    )
    pair_counts, (restaurants, restaurant_bytes) = run_concurrently(
        cells.sparkSession,
        lambda: checkpoint(aggregate_by(cells, ["restaurant", "item"], "sum(n) AS n")),
        lambda: checkpoint_with_size(by_restaurant),
    )
    items, item_bytes = checkpoint_with_size(
        aggregate_by(
            lookup_join(cells, restaurants, ["restaurant"], size=restaurant_bytes),
            ["item"],
            "sum(n) AS n",
            _array_expr(lambda j: f"sum({variable_exprs[j]} - n * mean[{j}])")
            + " AS target",
        )
    )

    def apply_operator(state: DataFrame) -> DataFrame:
        """Add ``image``: ``direction`` demeaned by restaurant and summed over each item's records."""
        restaurant_means = aggregate_by(
            join_items(state.select("item", "direction")),
            ["restaurant"],
            _array_expr(lambda j: f"sum(n * direction[{j}]) / sum(n)") + " AS mean",
        )
        item_corrections = aggregate_by(
            join_restaurants(restaurant_means),
            ["item"],
            _array_expr(lambda j: f"sum(n * mean[{j}])") + " AS pull",
        )
        return state.join(item_corrections, "item").selectExpr(
            "* EXCEPT (pull)", "zip_with(direction, pull, (d, p) -> n * d - p) AS image"
        )

    with (
        repeated_lookups(pair_counts, ["item"], item_bytes) as join_items,
        repeated_lookups(
            pair_counts, ["restaurant"], restaurant_bytes
        ) as join_restaurants,
    ):
        solution = _solve_conjugate_gradient(
            items, apply_operator, NOISE_FLOOR * sum_squares
        )
    # The last pair of factors is a first-order correction for the solver's remaining residual.
    factors = (
        restaurants.selectExpr("total AS a", "mean AS b")
        .union(solution.select("target", "effect"))
        .union(solution.select("effect", "residual"))
    )
    matrix_rows = aggregate_by(
        factors.selectExpr("posexplode(a) AS (i, value)", "b"),
        ["i"],
        _array_expr(lambda j: f"sum(value * b[{j}])") + " AS products",
    )
    return np.array([row.products for row in sorted(matrix_rows.collect())])


def _estimate_coefficient(
    cross_products: np.ndarray, sum_squares: np.ndarray, term_idx: int
) -> float | None:
    """Partial out the other regressors and return the term's coefficient, or None if it is collinear."""
    target_idx = _MEASURED_COLUMNS.index(TARGET)
    for j in range(_NUM_VARIABLES):
        if (
            j not in (term_idx, target_idx)
            and cross_products[j, j] > COLLINEARITY_TOLERANCE * sum_squares[j]
        ):
            pivot = cross_products[j]
            cross_products = cross_products - np.outer(pivot, pivot) / pivot[j]
    if (
        cross_products[term_idx, term_idx]
        <= COLLINEARITY_TOLERANCE * sum_squares[term_idx]
    ):
        return None
    return float(
        cross_products[term_idx, target_idx] / cross_products[term_idx, term_idx]
    )


def estimate_adjusted_effects(enriched: DataFrame) -> DataFrame:
    """Return one row per term with its ``coefficient``, which is null if it is not identifiable."""
    cells, cross_products = _compute_sufficient_stats(enriched)
    sum_squares = cross_products.diagonal()
    n = int(sum_squares[len(_MEASURED_COLUMNS) :].sum())
    if n:
        cross_products = cross_products - _compute_explained_cross_products(
            cells, sum_squares
        )
    coefficients = [
        _estimate_coefficient(cross_products, sum_squares, term_idx)
        for term_idx in range(len(TERMS))
    ]
    result = pa.table(
        {"term": TERMS, "n": [n] * len(TERMS), "coefficient": coefficients}
    )
    return cells.sparkSession.createDataFrame(
        result, "term string, n bigint, coefficient double"
    )
