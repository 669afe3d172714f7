"""Snippets for the result SQL that the tests run in DuckDB.

Each report module keeps a plain SQL statement of what the report returns,
over tables named customers, products, shop_orders and order_items.  DuckDB
turns decimal division into floating point, so ratios in that SQL are
rounded with integer arithmetic instead, through :func:`div_round`.
"""

from __future__ import annotations

LIVE = "status NOT IN ('Cancelled', 'Returned')"


def div_round(num: str, den: str, places: int, out_type: str, scale: int = 2) -> str:
    """SQL for ``num / den`` rounded half away from zero, exactly; null if den = 0."""
    n = f"CAST(({num}) * {10**scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10**scale} AS HUGEINT)"
    q = f"((2 * abs({n}) * {10**places} + abs({d})) // (2 * abs({d})))"
    signed = f"CAST((CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END) AS DECIMAL(38,0))"
    if places:
        signed = f"{signed} * CAST('1e-{places}' AS DECIMAL({places + 1},{places}))"
    return f"CAST(CASE WHEN ({den}) <> 0 THEN {signed} END AS {out_type})"


def pct(part: str, whole: str, places: int = 1, out_type: str = "DECIMAL(5,1)") -> str:
    return div_round(f"({part}) * 100", whole, places, out_type)


def month(d: str = "order_date") -> str:
    return f"strftime({d}, '%Y-%m')"
