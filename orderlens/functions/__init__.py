"""Column expressions shared by the operators: rounding, money sums, hashing, geometry, text."""

from orderlens.functions.core import (
    duration_avg,
    haversine_km,
    keyed_hash,
    money_avg,
    money_sum,
    round_half_away,
    safe_div,
    title_case,
)

__all__ = [
    "duration_avg",
    "haversine_km",
    "keyed_hash",
    "money_avg",
    "money_sum",
    "round_half_away",
    "safe_div",
    "title_case",
]
