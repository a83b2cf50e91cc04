"""Change from the previous period of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def previous_value(
    keys: Sequence[str],
    period: str,
    value: str,
    previous: str = "row",
    months: int = 1,
    order: Sequence[Column] | None = None,
) -> Column:
    """The value of the preceding row of the same keys in ``period`` order.

    ``previous='row'`` reads the preceding row, whatever its period;
    ``'calendar'`` reads it only when it is exactly ``months`` earlier and is
    NULL across a gap.  Rows per key are periods, so each window partition is
    bounded by the calendar.
    """
    w = Window.partitionBy(*keys).orderBy(*(order or [F.col(period).asc_nulls_last()]))
    prev = F.lag(value).over(w)
    if previous == "row":
        return prev
    if previous == "calendar":
        return F.when(F.lag(period).over(w) == F.add_months(F.col(period), -months), prev)
    raise ValueError(f"previous must be 'row' or 'calendar', not {previous!r}")
