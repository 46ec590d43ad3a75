"""Safe arithmetic expressions that avoid errors and NaN results, since Spark sorts NaN above every number."""

from collections.abc import Sequence

INFINITY = "double('inf')"
COMPARISON_DECIMALS = 6


def is_finite(value: str) -> str:
    """Check that the value is not null, NaN or infinite."""
    return f"coalesce(abs({value}) < {INFINITY}, false)"


def finite_or(value: str, fallback: str = "NULL") -> str:
    """Return the value if it is finite, otherwise ``fallback``."""
    return f"if({is_finite(value)}, {value}, {fallback})"


def null_if_nan(value: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({value}, NULL)"


def truncate_to_bigint(value: str) -> str:
    """Truncate a numeric string or JSON number to a bigint, or return null on overflow.

    Spark's cast clamps the double 2^63 to the maximum bigint. Casting through decimal detects that overflow, but is
    too slow for the common case of small integers.
    """
    exact_cast = f"try_cast(try_cast({value} AS decimal(38, 18)) AS bigint)"
    return f"coalesce(try_cast({value} AS int), if(abs(try_cast({value} AS double)) < 1e19, {exact_cast}, NULL))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two values, returning infinity with the sign of x for x/0 and null for 0/0."""
    return null_if_nan(
        f"if(({denominator}) = 0, ({numerator}) * {INFINITY}, ({numerator}) / ({denominator}))"
    )


def price_change(close: str, previous_close: str) -> str:
    """Compute the relative change between two closing prices."""
    return f"({ratio(close, previous_close)} - 1)"


def clamp_correlation(correlation: str) -> str:
    """Clamp a correlation to [-1, 1] to correct for floating-point error."""
    return f"if(abs({correlation}) > 1, signum({correlation}), {correlation})"


def round_for_comparison(score: str) -> str:
    """Round a score for screening and ranking so that floating-point error cannot reorder tied rules."""
    return f"round({score}, {COMPARISON_DECIMALS})"


def meets_minimum(score: str, minimum: float) -> str:
    """Check that the rounded score is at least the screening ``minimum``."""
    return f"{round_for_comparison(score)} >= double('{float(minimum)!r}')"


def array_sum(values: str) -> str:
    """Sum an array of doubles."""
    return f"aggregate({values}, 0D, (total, x) -> total + x)"


def array_product(values: str) -> str:
    """Multiply an array's non-null elements in order. Zero times infinity yields null."""
    return null_if_nan(
        f"aggregate({values}, 1D, (product, x) -> product * coalesce(x, 1D))"
    )


def array_mean(values: str) -> str:
    """Compute the mean of a non-empty array. The result is exact when all elements are equal."""
    first = f"get({values}, 0)"
    return f"({first} + aggregate({values}, 0D, (total, x) -> total + (x - {first})) / size({values}))"


def dot_product(left: str, right: str) -> str:
    """Compute the dot product of two equal-length arrays."""
    return array_sum(f"zip_with({left}, {right}, (a, b) -> a * b)")


def linear_score(coefficients: str, features: Sequence[str]) -> str:
    """Evaluate a linear model. ``coefficients`` is an array of the intercept followed by the weights."""
    return " + ".join(
        f"{coefficients}[{index}] * ({term})"
        for index, term in enumerate(["1D", *features])
    )
