"""Collapse versioned rows to the current version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Types whose values an aggregate can replace in place.
FIXED_WIDTH = (T.BooleanType, T.IntegralType, T.FractionalType, T.DateType, T.TimestampType, T.TimestampNTZType)


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Per key, the row with the largest ``order`` value(s).

    Rows that tie on keys and order are copies in the inputs this is used on,
    so any of them may be kept.  The partial aggregate collapses exact repeats
    before the shuffle.  Numbers, dates and times are picked one by one, which
    needs a hash table and no sort; where text is carried, or several columns
    order the versions, whole rows are picked, and Spark sorts them by key.
    ``columns`` limits the carried columns so that pruning reaches the scan.
    """
    order = [order] if isinstance(order, str) else list(order)
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    carried = [c for c in columns if c not in keys]
    if len(order) == 1 and all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in [*carried, *order]):
        return df.groupBy(*keys).agg(*[F.max_by(c, order[0]).alias(c) for c in carried])
    payload = list(dict.fromkeys(carried + [c for c in order if c not in keys]))
    order_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), order_key).alias("_v"))
    return picked.select(*keys, *[F.col("_v")[c].alias(c) for c in carried])
