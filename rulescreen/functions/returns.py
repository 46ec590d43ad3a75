"""Expressions for computing daily returns from rule signals and sanitizing stored returns."""

from rulescreen.functions.numeric import INFINITY, is_finite, null_if_nan


def is_rule_triggered(min_value: str, max_value: str) -> str:
    """Check that the row's rule (``direction``, ``threshold``) holds for all values in the given range.

    Comparisons are strict, any direction other than ``>`` is treated as ``<``, and a null bound never triggers.
    """
    return f"coalesce(if(direction = '>', {min_value} > threshold, {max_value} < threshold), false)"


def gross_factor(position: str, price_change: str) -> str:
    """Return one plus the price change when invested and 1 when in cash, or null if the change is undefined."""
    return null_if_nan(f"1 + {position} * {price_change}")


def held_factor(position: str, price_change: str) -> str:
    """Like ``gross_factor``, but always return 1 when not invested, even if the price change is undefined."""
    return f"if({position} = 1, 1 + {price_change}, 1D)"


def net_return(position: str, price_change: str) -> str:
    """Return the price change when invested, otherwise 0."""
    return f"if({position} = 1, {price_change}, 0D)"


def replace_infinite_factor(factor: str) -> str:
    """Replace an infinite factor, caused by a previous close of zero, with 1."""
    return f"if(abs({factor}) = {INFINITY}, 1D, {factor})"


def sanitize_factor(factor: str) -> str:
    """Sanitize a stored factor for compounding: infinities become 1, NaN and other negative values become null."""
    return (
        f"CASE WHEN {factor} >= 0 AND {is_finite(factor)} THEN {factor} "
        f"WHEN abs({factor}) = {INFINITY} THEN 1D END"
    )
