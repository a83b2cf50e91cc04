"""Column expressions and DataFrame helpers shared by the operators."""

from ledgerlens.functions.dates import (
    day_of,
    epoch_micros,
    minutes_between,
    month_index,
    month_of,
    months_between_starts,
    week_of,
)
from ledgerlens.functions.numeric import money_to_cents, ratio, round_ratio, round_ratio_decimal

__all__ = [
    "day_of",
    "epoch_micros",
    "minutes_between",
    "month_index",
    "month_of",
    "months_between_starts",
    "week_of",
    "money_to_cents",
    "ratio",
    "round_ratio",
    "round_ratio_decimal",
]
