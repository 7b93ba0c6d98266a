"""Column expressions for numeric parsing, validation and statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    expr,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)

# A cast alone would also accept strings such as '12d', 'inf' and '0x1p3'.
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def is_missing(value: Column | str) -> Column:
    """Return true for null, NaN or infinite values. The result is never null."""
    return ~is_finite(value).eqNullSafe(True)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def snap_to_zero(value: Column | str) -> Column:
    """Set values with magnitude below 1e-9 to 0, removing floating-point error from sums that should cancel."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < 1e-9, 0.0).otherwise(value)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string with optional sign, exponent and surrounding spaces; return null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage rounded half up to two decimals, or null if ``denominator`` is 0."""
    unrounded = try_divide(numerator.cast("decimal(19,0)") * 100, denominator)
    return F.round(unrounded, 2).cast("double")


def ceil_fraction(count: Column, fraction: float) -> Column:
    """Compute ``ceil(count * fraction)`` in decimal arithmetic; with doubles, 0.07 * 100 would round up to 8."""
    ratio = Fraction(str(fraction))
    scaled = count.cast("decimal(19,0)") * ratio.numerator + (ratio.denominator - 1)
    return call_function("div", scaled, lit(ratio.denominator))


def population_std(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the population standard deviation of integers from their count, sum and sum of squares.

    The subtraction is exact, so the result is independent of row order and is 0 when all values are equal.
    """
    total = total.cast("decimal(38,0)")
    sum_squares = sum_squares.cast("decimal(38,0)")
    return try_divide(sqrt(sum_squares * count - total * total), count)


def interpolate(rank: Column, lower: Column, upper: Column) -> Column:
    """Linearly interpolate the value at a fractional rank from the values at the two adjacent ranks."""
    interpolated = (ceil(rank) - rank) * lower + (rank - floor(rank)) * upper
    return when(lower == upper, lower).otherwise(interpolated)


def bin_index(column: str, edges: Sequence[float]) -> Column:
    """Return the number of ascending ``edges`` less than or equal to the column value, using binary search.

    Comparing directly against the edges assigns boundary values to the correct bin; dividing by the
    bin width can be off by one.
    """

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"`{column}` < double('{float(edges[mid])!r}')"
        return f"if({condition}, {build_search_expr(low, mid)}, {build_search_expr(mid + 1, high)})"

    return expr(build_search_expr(0, len(edges)))
