"""Ingestion of delivered sale lines: current versions, validation, quarantine and merges.

Lines arrive in versions (same line_id, later loaded_at).  The current
version of a line is the one with the largest loaded_at; exact repeats count
once.  Valid current lines go to a clean table partitioned by month, invalid
ones to a quarantine table with the first failing check.

Merges keep a line state table hash-partitioned into buckets of line_id.  A
merge rewrites only the buckets its rows touch, taking per line the latest
version among the stored and the incoming rows, so merging the same rows
twice changes nothing and batches may arrive in any order.  They use
Spark's dynamic partition overwrite: each bucket is replaced whole at job
commit, so a rerun after a stop never leaves duplicates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vendlens.functions.dates import lit_date, month_floor
from vendlens.operators.versions import latest_version
from vendlens.runtime import cut_lineage, path_exists, read_snapshot, write_snapshot
from vendlens.sources.tables import SCHEMAS

LINE_COLUMNS = [c for c, _ in SCHEMAS["flavor_lines"]]
FIRST_DAY, LAST_DAY = "2016-07-01", "2021-06-30"
CLEAN_COLUMNS = LINE_COLUMNS + ["month"]
QUARANTINE_COLUMNS = ["line_id", "store_id", "product_id", "sale_date", "reason"]
CLEAN_SCHEMA = ", ".join(f"{c} {t.simpleString()}" for c, t in SCHEMAS["flavor_lines"]) + ", month date"
QUARANTINE_SCHEMA = "line_id bigint, store_id bigint, product_id bigint, sale_date date, reason string"


def rejection_reason(first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> F.Column:
    """The first failing check of a line, or null for a valid line."""
    d = F.col("sale_date")
    return (
        F.when(F.col("store_id").isNull(), "no_store")
        .when(F.col("product_id").isNull(), "no_product")
        .when(d.isNull(), "no_date")
        .when((d < lit_date(first_day)) | (d > lit_date(last_day)), "date_out_of_range")
    )


def current_versions(lines: DataFrame) -> DataFrame:
    """Each line_id's latest version by loaded_at, all columns."""
    return latest_version(lines, ["line_id"], "loaded_at", LINE_COLUMNS)


def clean_rows(current: DataFrame) -> DataFrame:
    """Valid current lines with channel trimmed and lower-cased and the sale month added."""
    return current.where(rejection_reason().isNull()).select(
        *[F.lower(F.trim("channel")).alias("channel") if c == "channel" else F.col(c) for c in LINE_COLUMNS],
        month_floor("sale_date").alias("month"),
    )


def quarantine_rows(current: DataFrame) -> DataFrame:
    """Invalid current lines with the first failing check."""
    return current.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull()).select(
        *QUARANTINE_COLUMNS
    )


def _write_partitions(df: DataFrame, path: str, by: str) -> None:
    """Replace exactly the partitions present in ``df``, each one whole, at job commit."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def ingest(lines: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Collapse versions, then write valid lines by month and rejected lines by reason.

    The current versions are materialised once and both tables are derived
    from that checkpoint, so every line_id lands in exactly one of them.  Both
    are written as new snapshots: a correction may move a line to another month
    or table, where its old place must not stay.
    """
    current = cut_lineage(current_versions(lines))
    write_snapshot(clean_rows(current), clean_path, "month")
    write_snapshot(quarantine_rows(current), quarantine_path, "reason")


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The valid lines that ``ingest`` wrote last."""
    return read_snapshot(spark, path, CLEAN_SCHEMA).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines that ``ingest`` wrote last."""
    return read_snapshot(spark, path, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


# ------------------------------------------------------------------ merges


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("line_id"), F.lit(buckets)).cast("int"))


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_lines(spark: SparkSession, incoming: DataFrame, state_path: str, buckets: int) -> DataFrame:
    """Merge rows into the bucketed line state; return the merged state of the touched buckets.

    A stored version is replaced only by a strictly later loaded_at; equal or
    earlier incoming versions change nothing.
    """
    rows = with_bucket(incoming.select(*LINE_COLUMNS), buckets)
    stored = read_or_none(spark, state_path)
    if stored is not None:
        touched = rows.select("bucket").distinct()
        rows = stored.select(*LINE_COLUMNS, "bucket").join(touched, "bucket", "left_semi").unionByName(rows)
    merged = latest_version(rows, ["line_id"], ["loaded_at"], LINE_COLUMNS + ["bucket"])
    merged = cut_lineage(merged)
    _write_partitions(merged, state_path, "bucket")
    return merged


def batch_days(lines: DataFrame) -> list[tuple[dt.date, int, str]]:
    """Load batches by calendar day of loaded_at, ascending: day, number of lines and a digest of them."""
    digest = F.sum(F.xxhash64(*LINE_COLUMNS).cast("decimal(38,0)")).cast("string")
    days = lines.groupBy(F.to_date("loaded_at").alias("day")).agg(F.count(F.lit(1)).alias("lines"), digest.alias("digest"))
    return [tuple(r) for r in days.orderBy("day").collect()]


def _chunks(items: list, size: int) -> Iterable[list]:
    for i in range(0, len(items), size):
        yield items[i:i + size]


def upsert(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    buckets: int = 16,
    days_per_merge: int = 366,
) -> DataFrame:
    """Merge the table's daily load batches into a persistent target, in day order.

    The target keeps a log of merged batches; a restart skips those that are
    unchanged and merges a day again when lines have come or changed since,
    which the latest-version rule makes harmless.  Consecutive days are merged
    together (``days_per_merge`` per job): the state is the same either way.
    """
    state_path, log_path = f"{target}/lines", f"{target}/merged_days"
    log = read_or_none(spark, log_path)
    done = set() if log is None else {tuple(r) for r in log.select("day", "lines", "digest").collect()}
    pending = [batch for batch in batch_days(lines) if batch not in done]
    for chunk in _chunks(pending, days_per_merge):
        batch = lines.where(F.to_date("loaded_at").isin([day for day, _, _ in chunk]))
        merge_lines(spark, batch, state_path, buckets)
        spark.createDataFrame(chunk, "day date, lines bigint, digest string").write.mode("append").parquet(log_path)
    out = read_or_none(spark, state_path)
    if out is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t.simpleString()}" for c, t in SCHEMAS["flavor_lines"]))
    return out.select(*LINE_COLUMNS)
