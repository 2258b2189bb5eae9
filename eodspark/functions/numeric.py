"""Numeric column helpers.

Rounding follows the convention of NumPy and pandas: scale by 10^n, round to
the nearest integer with halves going to the even neighbour, scale back. On
doubles this differs from Spark's ``round`` (halves away from zero) and from
``bround`` (which rounds the decimal expansion), and it decides price-limit
flags, so every rounded output in this package goes through
:func:`round_half_even`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, places: int) -> Column:
    """``rint(x * 10^places) / 10^places`` on doubles; NULL stays NULL."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def nan_to_null(c) -> Column:
    """NaN becomes NULL, because ``NaN > x`` is true in Spark but not in NumPy."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def positive_number(c) -> Column:
    """True when the value is present, not NaN and above zero."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > F.lit(0.0))


def safe_divide(a, b) -> Column:
    """Division that gives NULL for a zero or NULL divisor instead of raising."""
    return F.try_divide(_col(a), _col(b))
