"""Rounding, integer arithmetic and means that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    lit,
    nanvl,
    rint,
    signum,
    try_divide,
    when,
)
from pyspark.sql.types import DataType


def round_half_away(value: Column, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimal places, with ties away from zero.

    Uses floating-point arithmetic to avoid the per-value string-to-decimal conversion in ``F.round``.
    """
    if digits:
        return round_half_away(value * 10**digits) / 10**digits
    nearest = rint(value)
    return when(F.abs(value - nearest) == 0.5, value + signum(value) * 0.5).otherwise(
        nearest + 0.0
    )


def round_half_even(value: Column) -> Column:
    """Round a double to the nearest integer, with ties to even. The result is never -0.0."""
    return rint(value) + 0.0


def round_tenths_half_even(value: Column) -> Column:
    """Round a double's exact binary value to one decimal place, with only exact ties rounded to even.

    Rounding error in ``value * 10`` can create a false tie. However, ``value * 8`` and ``value * 2`` are
    exact, as is the error term of their sum, whose sign shows which side of the midpoint the value is on.
    """
    tenths = value * 10
    error = (value * 8 - tenths) + value * 2
    correction = when(F.abs(tenths - rint(tenths)) == 0.5, signum(error) / 4).otherwise(
        0
    )
    return when(
        F.abs(value) < 2.0**48, round_half_even(tenths + correction) / 10
    ).otherwise(value)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact and overflow-safe for every bigint."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Both yield NaN when multiplied by 0.

    Unlike ``when``, this form lets Spark evaluate an expensive ``value`` once, in a separate generated method.
    """
    return nanvl(value + value * 0.0, lit(None).cast("double"))


def whole(value: Column, kind: DataType | str = "long") -> Column:
    """Cast a double to an integer type, returning null if it has a fractional part or is out of range."""
    return when((value == rint(value)) & (value < 2.0**63), value.try_cast(kind))


def exact_mean(value: Column, precision: int, digits: int) -> Column:
    """Average values quantized to ``precision`` decimals, rounding the mean half away from zero to ``digits``.

    Floating-point sums are order-dependent, so a mean at a rounding tie could round either way. Each value
    is therefore split into two small integers, whose sums stay exact over a trillion rows. This is much
    faster than summing decimals and cannot overflow; extremely large values only lose precision.
    """
    radix = 4096
    scaled = round_half_away(value * 10**precision)
    high_part = rint(scaled / radix)
    high_sum = F.sum(high_part)
    low_sum = F.sum(scaled - high_part * radix)
    divisor = count(value) * 10**precision
    total = high_sum.try_cast("decimal(16,0)") * radix + low_sum.try_cast(
        "decimal(16,0)"
    )
    exact_result = F.round(try_divide(total, divisor), digits).cast("double")
    return coalesce(
        exact_result,
        round_half_away(try_divide(high_sum * radix + low_sum, divisor), digits),
    )
