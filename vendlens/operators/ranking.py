"""Distributed row numbering over a total order.

``row_number()`` over an unpartitioned window pulls every row into one task.
Here the data is range-sorted across partitions, each row gets its position
within its partition, and a table with one row per partition (bounded by the
partition count) supplies the offsets.  The sorted data is checkpointed first
so that the offsets and the rows come from the same partition layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendlens.runtime import cut_lineage


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "index") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which should be a total order."""
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ordered = cut_lineage(ordered)
    per_part = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first"))
    offsets = per_part.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_first", "_offset")
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint")
    )
    return numbered.drop("_part", "_mono", "_first", "_offset")
