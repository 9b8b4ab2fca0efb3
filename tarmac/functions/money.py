"""Exact money arithmetic.

Raw amounts are doubles holding at most two decimals.  They are turned
into whole cents (``bigint``) so that sums are exact, fast (plain long
adds inside generated code) and independent of summation order.  Ratios
are rounded half up with integer arithmetic on ``decimal(38,0)``, so no
binary floating-point error can move a result across a rounding boundary
and nothing overflows at any realistic scale.  Results leave as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.text import col_of

WHOLE = "decimal(38,0)"


def cents(c: str | Column) -> Column:
    """Money double -> exact whole cents as bigint."""
    return (col_of(c).cast("decimal(18,2)") * 100).cast("bigint")


def from_cents(c: str | Column) -> Column:
    """Whole cents -> money double."""
    return col_of(c).cast("double") / F.lit(100.0)


def floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for whole ``a >= 0`` and ``b > 0``."""
    a = a.cast(WHOLE)
    b = b.cast(WHOLE)
    return ((a - F.pmod(a, b)) / b).cast(WHOLE)


def round_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number.

    Both inputs must be whole numbers.  A zero or NULL divisor gives NULL.
    """
    n = num.cast(WHOLE)
    d = den.cast(WHOLE)
    magnitude = floor_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, magnitude * F.signum(n) * F.signum(d)).cast(WHOLE)


def row_ratio(num: Column, den: Column, places: int = 2, scale: int = 1) -> Column:
    """``round(scale * num / den, places)`` half up for one row's small values.

    Same result as :func:`ratio`, in plain long arithmetic: exact while
    ``scale * 10**places * |num|`` stays below 2**52, which a single sale
    line's cents always do.  Use :func:`ratio` for aggregated values.
    """
    step = 10 ** places
    n = num.cast("bigint") * (scale * step)
    d = den.cast("bigint")
    top = F.abs(n) * 2 + F.abs(d)
    bottom = F.abs(d) * 2
    magnitude = ((top - F.pmod(top, bottom)) / bottom).cast("bigint")
    signed = magnitude * F.signum(n).cast("bigint") * F.signum(d).cast("bigint")
    return F.when(d != 0, signed.cast("double") / F.lit(float(step)))


def ratio(num: Column, den: Column, places: int = 2, scale: int = 1) -> Column:
    """``round(scale * num / den, places)`` half up, as a double.

    ``num`` and ``den`` are whole numbers in the same unit (for example
    cents over cents, or units over lines).  Use ``scale=100`` for a
    percentage.  A zero divisor gives NULL.
    """
    step = 10 ** places
    return round_div(num.cast(WHOLE) * (scale * step), den).cast("double") / F.lit(float(step))


def money_ratio(num_cents: Column, den: Column, places: int = 2) -> Column:
    """``round(money / count, places)`` where money is in cents."""
    step = 10 ** places
    if places > 2:
        raise ValueError("money is held to the cent")
    return round_div(num_cents.cast(WHOLE) * step, den.cast(WHOLE) * 100).cast("double") / F.lit(float(step))


def pct_label(value: Column) -> Column:
    """A percentage as the shortest text of its double followed by ``%``."""
    return F.concat(value.cast("double").cast("string"), F.lit("%"))
