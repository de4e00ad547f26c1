"""P-values, computed in the JVM with the Commons Math library that ships with Spark."""

MIN_P_VALUE = 1e-300


def _incomplete_beta(x: str, a: str, b: str) -> str:
    return (
        "double(reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
        f"double({x}), double({a}), double({b})))"
    )


def f_test_p_value(ss_model: str, ss_error: str, df_model: str, df_error: str) -> str:
    """Return the F-test p-value from the model and error sums of squares.

    This is the upper tail of the F distribution at ``(ss_model / df_model) / (ss_error /
    df_error)``. Small F statistics use the lower tail's complement to avoid losing precision.
    """
    ss_total = f"({ss_model} + {ss_error})"
    lower_tail = _incomplete_beta(
        f"{ss_model} / {ss_total}", f"{df_model} / 2", f"{df_error} / 2"
    )
    upper_tail = _incomplete_beta(
        f"{ss_error} / {ss_total}", f"{df_error} / 2", f"{df_model} / 2"
    )
    return f"""CASE WHEN {ss_total} > 0 AND {df_model} > 0 AND {df_error} > 0 THEN
        IF({ss_model} * {df_error} < {ss_error} * {df_model}, 1 - {lower_tail}, {upper_tail}) END"""


def correlation_p_value(r: str, n: str) -> str:
    """Return the two-sided p-value of Pearson correlation ``r`` over ``n`` observations."""
    p_value = f_test_p_value(
        f"({r} * {r})", f"((1 - {r}) * (1 + {r}))", "1", f"({n} - 2)"
    )
    return f"IF({n} = 2 AND {r} IS NOT NULL, 1, {p_value})"


def flush_to_zero(p_value: str) -> str:
    """Replace a p-value with 0 if it is too small to represent accurately as a double."""
    return f"IF({p_value} < {MIN_P_VALUE}, 0, {p_value})"
