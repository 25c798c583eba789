"""Totals, ratios and concentration measures."""

AMOUNTS = ("asset", "depdom", "eq")


def total(amount: str) -> str:
    """Sum ``amount`` over a group, returning 0 instead of null if all values are null."""
    return f"coalesce(sum({amount}), 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator`` as a double; null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS double), {denominator})"


def percent(numerator: str, denominator: str) -> str:
    """Compute ``numerator`` as a percentage of ``denominator``; null if the denominator is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def growth(current: str, previous: str) -> str:
    """Compute percentage growth; null unless the previous value is positive."""
    return f"IF({previous} > 0, 100D * (CAST({current} AS double) - {previous}) / {previous}, NULL)"


def hhi(amount: str) -> str:
    """Aggregate one row per firm into the Herfindahl-Hirschman index (0 to 10,000); 0 if the total is 0.

    The sum of squared shares equals the sum of squares over the squared total, which avoids joining the total back.
    """
    return (
        f"coalesce(try_divide(1e4 * sum(pow({amount}, 2)), pow(sum({amount}), 2)), 0D)"
    )


def without_nan(value: str) -> str:
    """Replace NaN with null in a double expression."""
    return f"nanvl({value}, NULL)"


def clipped(value: str, low: float, high: float) -> str:
    """Clip ``value`` to the range ``[low, high]``, preserving nulls."""
    return f"CASE WHEN {value} < {low}D THEN {low}D WHEN {value} > {high}D THEN {high}D ELSE {value} END"
