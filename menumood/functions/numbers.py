"""Sums, means and comparisons that are deterministic regardless of partitioning."""

# A series whose relative range is below this tolerance varies only by floating-point noise.
NOISE_TOLERANCE = 1e-9


def total(value: str) -> str:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def exact_mean(amount: str, count: str) -> str:
    """Divide an exact sum by a count, returning a double, or null if the count is 0.

    Amounts have at most four decimal places. Scaling them to integers before dividing means the
    result is rounded only once, so groups with equal means get equal doubles and ties are preserved.
    """
    return f"try_divide(double({amount} * 10000BD), {count} * 1e4)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def has_variation(min_value: str, max_value: str) -> str:
    """Check whether the range of a series exceeds floating-point noise."""
    return f"coalesce({max_value} - {min_value} > {NOISE_TOLERANCE} * greatest(1, abs({max_value}), abs({min_value})), false)"
