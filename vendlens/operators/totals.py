"""Attach whole-table aggregates to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of ``totals``, an ungrouped aggregate of exactly one row, to every row.

    The one-row side is broadcast, so this never shuffles ``df`` and never
    multiplies its rows.
    """
    return df.crossJoin(F.broadcast(totals))
