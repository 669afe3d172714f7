"""Shared column expressions: live orders, month keys, exact rounding."""

from storelens.functions.expressions import (
    days_between,
    div_round,
    is_live,
    month_key,
    pct,
    round_half_up,
    row_ratio,
)

__all__ = ["days_between", "div_round", "is_live", "month_key", "pct", "round_half_up", "row_ratio"]
