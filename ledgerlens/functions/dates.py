"""Calendar expressions.

Every period is a ``DateType`` value holding the first day of the period, so
periods join, sort and compare as plain dates.  Weeks start on Monday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(c: ColumnOrName) -> Column:
    """Calendar date of a date or timestamp."""
    return F.to_date(_col(c))


def month_of(c: ColumnOrName) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def week_of(c: ColumnOrName) -> Column:
    """Monday of the week of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "week")


def month_index(c: ColumnOrName) -> Column:
    """Months since year 0 (``year * 12 + month - 1``), for whole-month distances."""
    d = F.to_date(_col(c))
    return F.year(d) * 12 + F.month(d) - 1


def months_between_starts(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Whole calendar months from the month of ``earlier`` to the month of ``later``."""
    return (month_index(later) - month_index(earlier)).cast("int")


def epoch_micros(c: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock (time-zone free) timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(c).cast("timestamp_ntz"))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Fractional minutes from ``start`` to ``end``, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 60_000_000.0
