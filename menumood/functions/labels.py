"""SQL expressions for display formatting and for labelling statistical results."""

# A correlation gets the first label whose threshold its absolute value exceeds.
STRENGTH_THRESHOLDS = {"very_strong": 0.7, "strong": 0.5, "moderate": 0.3, "weak": 0.1}
SIGNIFICANCE_LEVEL = 0.05


def promotion_label(flag: str) -> str:
    """Return the label for promotion flag 0 or 1, or null for any other value."""
    return (
        f"CASE {flag} WHEN 0 THEN 'Without promotion' WHEN 1 THEN 'With promotion' END"
    )


def format_currency(amount: str) -> str:
    """Format an amount as currency, such as ``$1,234.50``, rounding half to even."""
    return f"concat('$', format_number(bround({amount}, 2), 2))"


def to_title_case(name: str) -> str:
    """Convert a column name to title case: ``meal_type`` becomes ``Meal Type``."""
    return f"initcap(replace({name}, '_', ' '))"


def correlation_strength(r: str) -> str:
    """Return the strength label for correlation ``r``, or null if it is undefined."""
    cases = " ".join(
        f"WHEN abs({r}) > {threshold} THEN '{label}'"
        for label, threshold in STRENGTH_THRESHOLDS.items()
    )
    return f"CASE {cases} WHEN {r} IS NOT NULL THEN 'negligible' END"


def correlation_direction(r: str) -> str:
    """Label correlation ``r`` as positive or negative. Zero counts as negative."""
    return f"CASE WHEN {r} > 0 THEN 'positive' WHEN {r} IS NOT NULL THEN 'negative' END"


def is_significant(p_value: str) -> str:
    """Check whether a p-value is below the significance level. Null is not significant."""
    return f"coalesce({p_value} < {SIGNIFICANCE_LEVEL}, false)"


def trend(forecast_mean: str, observed_mean: str) -> str:
    """Label the demand trend as ``up`` or ``down``, or null if there is no forecast."""
    return f"CASE {forecast_mean} > {observed_mean} WHEN true THEN 'up' WHEN false THEN 'down' END"
