"""Carrying a table's other columns through an operator, whatever their names are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, used: Sequence[str]) -> DataFrame:
    """``docs`` with the ``used`` columns and all others within one column, ``others``."""
    others = [c for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(None)).alias("others"))


def put_back(frame: DataFrame, used: Sequence[str], names: Sequence[str], *more: str) -> DataFrame:
    """The columns ``names`` as they were before :func:`set_aside`, then ``more`` columns of ``frame``."""
    columns = [F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in names]
    return frame.select(*columns, *more)
