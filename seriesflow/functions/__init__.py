"""Column expressions shared by the operators."""

from seriesflow.functions.columns import (
    canonical_symbol,
    canonical_channel,
    nan_to_null,
    is_missing,
    utc_date,
    month_end,
    round_money,
    safe_return,
)

__all__ = [
    "canonical_symbol",
    "canonical_channel",
    "nan_to_null",
    "is_missing",
    "utc_date",
    "month_end",
    "round_money",
    "safe_return",
]
