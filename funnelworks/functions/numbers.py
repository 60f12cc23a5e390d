"""Numeric expressions for derived funnel metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

from funnelworks.functions import ColumnOrName, column


def rate_pct(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage for publishing, rounded half to even to one decimal place.

    A zero denominator is treated as 1. Rounding is done in whole tenths of a percent, because
    rounding the percentage itself to one decimal would give 28.7 for 23/80 instead of 28.8.
    """
    denominator = column(denominator)
    ratio = column(numerator) / when(denominator == 0, 1).otherwise(denominator)
    return rint(ratio * 1000) / 10


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return an unrounded percentage, or null if the denominator is 0."""
    return try_divide(column(numerator) * 100.0, denominator)


def residual(
    total: ColumnOrName, part: ColumnOrName, floor: int | None = None
) -> Column:
    """Return ``total - part``, clamped to at least ``floor``, or null if either operand is null."""
    difference = column(total) - column(part)
    return (
        difference
        if floor is None
        else when(difference < floor, floor).otherwise(difference)
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), column(value))
