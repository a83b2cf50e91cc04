"""Rates and exact half-up rounding.

Rounding a double (``round(1.005, 2)``) depends on its binary expansion, and
rounding a decimal quotient rounds twice.  Rates are therefore rounded from
integer numerators and denominators: for ``q = n / d`` and ``m = 10 ** places``
the half-up result is ``(2 * |n| * m + |d|) div (2 * |d|) / m`` with the sign of
``q`` (halves round away from zero), computed with exact integer arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Unrounded ``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def money_to_cents(c: ColumnOrName, scale: int = 2) -> Column:
    """A decimal amount with ``scale`` places as an exact integer ``decimal(38,0)``."""
    return (_col(c) * F.lit(10**scale)).cast("decimal(38,0)")


def _exact_div(a: Column, b: Column) -> Column:
    """``a div b`` for non-negative integral decimals; the quotient is exact before the cast."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def _scaled_quotient(numerator: ColumnOrName, denominator: ColumnOrName, places: int) -> Column:
    """``round_half_up(n / d * 10**places)`` as ``decimal(38,0)``; NULL when d is 0 or NULL."""
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    an, ad = F.abs(n), F.abs(d)
    q = _exact_div(an * F.lit(2 * 10**places) + ad, ad * F.lit(2))
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -q).otherwise(q))


def round_ratio(numerator: ColumnOrName, denominator: ColumnOrName, places: int) -> Column:
    """``n / d`` rounded half up to ``places`` decimals, as a double.

    Both arguments must hold whole numbers (counts, or money in cents).
    """
    return _scaled_quotient(numerator, denominator, places).cast("double") / float(10**places)


def round_ratio_decimal(numerator: ColumnOrName, denominator: ColumnOrName, places: int, precision: int = 38) -> Column:
    """``n / d`` rounded half up to ``places`` decimals, as ``decimal(precision, places)``."""
    q = _scaled_quotient(numerator, denominator, places)
    unit = F.lit(Decimal(1).scaleb(-places)).cast(f"decimal(38,{places})")
    return (q * unit).cast(f"decimal({precision},{places})")
