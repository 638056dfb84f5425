"""Reusable column expressions (dates, money, keys)."""

from strata.functions.columns import (
    cents,
    is_finite,
    lenient_date,
    md5_key,
    money_avg,
    money_sum,
    round_money,
    round_ratio,
    strict_date,
    strip_spaces,
)

__all__ = [
    "cents",
    "is_finite",
    "lenient_date",
    "md5_key",
    "money_avg",
    "money_sum",
    "round_money",
    "round_ratio",
    "strict_date",
    "strip_spaces",
]
