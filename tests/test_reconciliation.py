"""Test hierarchical forecast reconciliation against a dense least-squares solution."""

import numpy as np
import pandas as pd
import pytest

from menumood import Config, write_enriched
from menumood.cli import main
from menumood.operators.cleaning import clean_sales
from menumood.operators.reconciliation import reconcile, build_reconciled_forecasts
from menumood.plans.forecasting import reconciled_forecast_job
from menumood.plans.sql import expand_fragments
from tests import brute_force
from tests.samples import day, make_sale, write_config
from tests.support import arrow_to_rows, run_sql

SALES_WITH_HIERARCHY_SQL = expand_fragments("""
WITH records AS {{sales}}, homes AS (
    SELECT restaurant_id AS id, first(restaurant_type ORDER BY n DESC, restaurant_type) AS home
    FROM (SELECT restaurant_id, restaurant_type, count(*) AS n FROM records GROUP BY ALL)
    GROUP BY id
)
SELECT home, id, date, coalesce(sum(sales), 0)
FROM records JOIN homes ON restaurant_id IS NOT DISTINCT FROM id GROUP BY ALL
""")


def reference_reconciliation(nodes: list[tuple], base, weights) -> np.ndarray:
    """Return the weighted projection of ``base`` where each parent is the sum of its children."""
    parents = {node[:-1] for node in nodes if node}
    constraints = np.array(
        [[(n == p) - (n != p == n[:-1]) for n in nodes] for p in parents], float
    )
    lagrange_multipliers = np.linalg.lstsq(
        constraints * weights @ constraints.T, constraints @ base
    )[0]
    return base - weights * (constraints.T @ lagrange_multipliers)


def node_of(row) -> tuple:
    return row[1 : 1 + ["total", "type", "restaurant"].index(row.level)]


def test_deep_hierarchy_with_fixed_nodes_matches_dense_solution(spark, as_if_large):
    rng = np.random.default_rng(5)
    sampled_keys = rng.integers([3, 4, 60], size=(400, 3)).tolist()
    leaves = {(a or None, b or None, c) for a, b, c in sampled_keys}
    nodes = list({leaf[:depth] for leaf in leaves for depth in range(4)})
    weights = rng.lognormal(0, 2, len(nodes)) * (rng.random(len(nodes)) > 0.1)
    weights[nodes.index(())] = 3
    rows, expected = [], {}
    for date in (day(0), day(1)):
        base = rng.normal(100, 30, len(nodes))
        solution = reference_reconciliation(nodes, base, weights)
        for node, *base_and_weight, expected_forecast in zip(
            nodes, base, weights, solution
        ):
            rows.append(
                (
                    len(node),
                    *(*node, None, None, None)[:3],
                    date,
                    *map(float, base_and_weight),
                )
            )
            expected[rows[-1][:5]] = expected_forecast
    schema = "depth int, a int, b int, c int, date date, base double, weight double"
    actual = reconcile(spark.createDataFrame(rows, schema), ["a", "b", "c"]).collect()
    assert {row[:5]: row.forecast for row in actual} == pytest.approx(expected)
    assert all(row.forecast == row.base for row in actual if row.weight == 0)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_base_and_reconciled_forecasts_match_python_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sales_by_node = {}
    for *leaf, date, amount in arrow_to_rows(
        run_sql(SALES_WITH_HIERARCHY_SQL, data_dir)
    ):
        for depth in range(3):
            group = sales_by_node.setdefault(tuple(leaf[:depth]), {})
            group[date] = group.get(date, 0) + amount
    calendar = pd.date_range(min(sales_by_node[()]), max(sales_by_node[()])).date
    rows = reconciled_forecast_job(spark, data_dir, 3).orderBy("date").collect()
    assert len(rows) == 3 * len(sales_by_node)
    for node, amounts in sales_by_node.items():
        series = pd.Series(
            {date: float(amounts.get(date, 0)) for date in sales_by_node[()]}
        )
        values = series.reindex(calendar).ffill().to_numpy()
        group = [row for row in rows if node_of(row) == node]
        assert [(row.date - calendar[-1]).days for row in group] == [1, 2, 3]
        assert group[0].weight == pytest.approx(np.mean(np.diff(values)[-30:] ** 2))
        base = [values[-1]] * 3
        assert (group[0].ar1 is None) == (group[0].weight == 0)
        if group[0].weight:
            base = brute_force.compute_expected_forecast(
                values, *brute_force.get_arma_coefficients(group[0]), 3
            )
        assert [row.base for row in group] == brute_force.approx_to_scale(base, values)
    for date in {row.date for row in rows}:
        group = [row for row in rows if row.date == date]
        weights, base, forecast = np.array([row[4:7] for row in group]).T
        expected = reference_reconciliation(list(map(node_of, group)), base, weights)
        assert forecast == pytest.approx(expected, abs=1e-6) and not np.allclose(
            forecast, base
        )


def test_restaurant_is_assigned_its_most_frequent_type(spark, table, tmp_path):
    types_by_id = {
        1: ["b", "a", None],
        2: [None, None, "a"],
        3: [None, "b"],
        None: ["b", "b", "a"],
    }
    rows = [
        make_sale(restaurant_id=i, restaurant_type=kind)
        for i in types_by_id
        for kind in types_by_id[i]
    ]
    config = Config("s", "p", f"{tmp_path}/enriched", "parquet", str(tmp_path))
    write_enriched(clean_sales(table("menu_sales", rows)), config.enriched)
    main(["reconcile", write_config(tmp_path, config), "--horizon", "1"])
    actual = spark.read.parquet(f"{tmp_path}/reconciled_forecast").collect()
    expected_leaves = {("a", 1): 30, (None, 2): 30, ("b", 3): 20, ("b", None): 30}
    expected_parents = {("a",): 30, (None,): 30, ("b",): 50, (): 110}
    assert {
        node_of(row): row.forecast for row in actual
    } == expected_leaves | expected_parents


def test_empty_sales_return_no_forecast_and_excessive_horizon_raises(table):
    sales_df = clean_sales(table("menu_sales", []))
    assert build_reconciled_forecasts(sales_df).collect() == []
    with pytest.raises(ValueError, match="horizon"):
        build_reconciled_forecasts(sales_df, 31)
