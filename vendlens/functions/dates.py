"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_floor(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def months_since(c: Column | str, origin: str) -> Column:
    """Calendar months from ``origin`` to the date, ignoring the day (origin month gives 0)."""
    c = F.col(c) if isinstance(c, str) else c
    o = dt.date.fromisoformat(origin)
    return (F.year(c) - o.year) * 12 + (F.month(c) - o.month)


def lit_date(value: str) -> Column:
    return F.lit(dt.date.fromisoformat(value))


def add_months(value: str, n: int) -> str:
    d = dt.date.fromisoformat(value)
    m = d.month - 1 + n
    return dt.date(d.year + m // 12, m % 12 + 1, 1).isoformat()
