"""Exact decimal arithmetic helpers.

Money stays decimal throughout. Ratios are truncated toward zero at a fixed
number of places, which Spark's own decimal division (it rounds at a
precision-dependent scale) does not do; SQL ``div`` on decimals is exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


# Amounts below this size, in ten-thousandths and times 10**4, still fit a long.
_LONG_RATIO_LIMIT = 10**10


def truncated_ratio_units(numerator: Column, denominator: Column, places: int) -> Column:
    """``trunc(numerator / denominator, places) * 10**places`` as an exact long.

    Both have at most four decimals, and ``places`` is at most 4. A zero or NULL
    denominator gives NULL instead of an ANSI error. Amounts of usual size are divided
    as longs, which takes a fraction of the time of a decimal division.
    """
    scaled = numerator * F.lit(10**places)
    exact = F.call_function("div", scaled, F.nullif(denominator, F.lit(0)))
    whole = lambda x: (x * F.lit(Decimal(10**4))).cast("bigint")
    quick = F.call_function("div", whole(numerator) * F.lit(10**places), F.nullif(whole(denominator), F.lit(0)))
    small = (F.abs(numerator) < _LONG_RATIO_LIMIT) & (F.abs(denominator) < _LONG_RATIO_LIMIT)
    return F.when(small, quick).otherwise(exact)


def truncated_percent(numerator: Column, denominator: Column, places: int, scale: int) -> Column:
    """Ratio truncated toward zero to ``places`` decimals, times 100.

    Returned as ``decimal(38, scale)``; 0 when the denominator is not
    positive.
    """
    units = truncated_ratio_units(numerator, denominator, places)
    # units / 10**places * 100 == units * 10**(2 - places)
    value = units.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(2 - places))
    zero = F.lit(0).cast(f"decimal(38,{scale})")
    return F.when(denominator > 0, value.cast(f"decimal(38,{scale})")).otherwise(zero)


def truncated_quotient(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` truncated toward zero to ``places`` decimals."""
    units = truncated_ratio_units(numerator, denominator, places)
    return (units.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-places))).cast(
        f"decimal(38,{places})"
    )


def round_half_even(x: Column, places: int) -> Column:
    """Round a double half-to-even at ``places`` decimals via ``rint``."""
    factor = float(10**places)
    return F.rint(x * F.lit(factor)) / F.lit(factor)


def finite_or_zero(x: Column) -> Column:
    """The number, or 0.0 for NULL, NaN and infinities."""
    return F.when(F.abs(x) < float("inf"), x).otherwise(0.0)


def exact_mean(total: Column, count: Column) -> Column:
    """Mean as a double from an exact decimal sum and a count."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))
