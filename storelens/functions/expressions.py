"""Column expressions shared by the reports.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.

Money is exact decimal throughout.  Ratios, means and percentages are
computed with :func:`div_round`, which rounds the exact quotient half away
from zero once, instead of rounding an already-rounded decimal quotient (a
plain decimal ``/`` keeps only six or so fraction digits, and rounding that
again can land on the wrong side of a tie).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.sources.schemas import NOT_LIVE_STATUSES


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(status: str | Column = "status", not_live=NOT_LIVE_STATUSES) -> Column:
    """True for orders that count as revenue.

    Statuses are compared as exact text.  Like SQL ``NOT IN``, a null status
    gives null, which a filter treats as false: null-status orders are not live.
    """
    return ~col(status).isin(*not_live)


def month_key(d: str | Column = "order_date") -> Column:
    """Sortable ``yyyy-MM`` month text of a date (null stays null)."""
    return F.date_format(col(d), "yyyy-MM")


def _unscaled(c: Column, scale: int) -> Column:
    """Exact integer value of ``c * 10^scale`` as decimal(38,0)."""
    return (col(c) * F.lit(Decimal(10**scale))).cast("decimal(38,0)")


def div_round(num, den, places: int, out_type: str | None = None, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places``, exactly.

    Both operands may be integers or decimals with at most ``scale`` fraction
    digits.  They are turned into exact integers ``n`` and ``d``; then
    ``|n| * 10^places / |d|`` is rounded with integer arithmetic as
    ``(2|n|10^p + |d|) div 2|d|``, and the sign re-applied.  Null when either
    side is null or ``den`` is zero.
    """
    n = _unscaled(num, scale)
    d = _unscaled(den, scale)
    a = F.abs(n) * F.lit(Decimal(2 * 10**places)) + F.abs(d)
    b = F.abs(d) * F.lit(Decimal(2))
    # Exact integer division: subtract the (exact) remainder first, so the
    # decimal quotient below is a whole number and needs no rounding.
    q = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed * F.lit(Decimal(1).scaleb(-places)) if places else signed
    result = F.when(d != 0, value)
    return result.cast(out_type) if out_type else result


def row_ratio(num, den, places: int, out_type: str, num_type: str = "decimal(22,2)") -> Column:
    """Per-row ``num / den`` rounded half away from zero, exactly, on the fast path.

    For a decimal divisor of precision p2, Spark's decimal division keeps
    (dividend scale + p2 + 1) fraction digits, rounding half up.  A quotient
    of two such decimals that is not itself a rounding tie lies further from
    the nearest tie than that last digit can move it, so rounding Spark's
    quotient once more gives the exact result.  ``num`` is narrowed to
    ``num_type`` so the division keeps its full scale (no precision loss).
    Null when ``den`` is zero or null.  Use :func:`div_round` for sums,
    whose wide types would lose scale.
    """
    q = F.try_divide(col(num).cast(num_type), col(den))
    return F.round(q, places).cast(out_type)


def pct(part, whole, places: int = 1, out_type: str = "decimal(5,1)") -> Column:
    """``part * 100 / whole`` rounded half away from zero (null if whole is 0)."""
    return div_round(col(part) * F.lit(100), whole, places, out_type)


def round_half_up(c, places: int, out_type: str | None = None) -> Column:
    """Round an exact decimal half away from zero (Spark's ``round``)."""
    r = F.round(col(c), places)
    return r.cast(out_type) if out_type else r


def days_between(end, start) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(col(end), col(start))
