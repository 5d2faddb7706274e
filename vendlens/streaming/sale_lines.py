"""Continuous ingestion of sale lines with Structured Streaming.

New line files are read as a stream.  Each micro-batch is merged into the
bucketed line state (latest loaded_at per line_id wins), and the touched
buckets of the clean table, the quarantine table and the per-bucket monthly
product totals are rebuilt from the merged state.  Every sink write is an
idempotent bucket replacement, and the stream's checkpoint records which
files were processed, so a restart after a stop neither loses nor repeats
lines; a replayed micro-batch rewrites the same buckets with the same rows.

Lines loaded long after their sale date are merged like any other: the
state is keyed by line, not by event time, so nothing is dropped for
arriving late.  Totals are kept per bucket, so a correction replaces its
line's old quantity instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendlens.functions.dates import lit_date, month_floor
from vendlens.runtime import workspace
from vendlens.sources import sale_lines as sl
from vendlens.sources.tables import schema_of



def _sentinel() -> F.Column:
    return F.lit(None).cast("bigint")


def line_stream(spark: SparkSession, path: str, base_path: str | None = None, files_per_trigger: int | None = 1) -> DataFrame:
    """Stream of raw sale line rows from Parquet files under ``path`` (a folder or a glob).

    A micro-batch takes ``files_per_trigger`` new files, or all there are if that is None.
    """
    reader = spark.readStream.schema(schema_of("flavor_lines"))
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def monthly_totals_rows(state: DataFrame, first_day: str = sl.FIRST_DAY, last_day: str = sl.LAST_DAY) -> DataFrame:
    """Per bucket, product and month: cases and lines of current lines with product, date and quantity."""
    kept = state.where(
        F.col("product_id").isNotNull() & F.col("sale_date").isNotNull() & F.col("quantity").isNotNull()
        & (F.col("sale_date") >= lit_date(first_day)) & (F.col("sale_date") <= lit_date(last_day))
    )
    return kept.groupBy("bucket", "product_id", month_floor("sale_date").alias("month")).agg(
        F.sum("quantity").alias("cases"), F.count(F.lit(1)).alias("lines")
    )


class LineSink:
    """foreachBatch sink that maintains the line state and the tables derived from it."""

    def __init__(self, root: str, buckets: int = 16):
        self.root = root
        self.buckets = buckets
        self.state = f"{root}/state"
        self.clean = f"{root}/clean"
        self.quarantine = f"{root}/quarantine"
        self.totals = f"{root}/bucket_totals"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = sl.merge_lines(spark, batch, self.state, self.buckets)
        touched = merged.select("bucket").distinct()
        # One marker row per touched bucket, so a bucket left without rows is still replaced.
        marker = touched.select(_sentinel().alias("line_id"), "bucket")
        clean = sl.with_bucket(sl.clean_rows(merged), self.buckets)
        self._replace(clean.unionByName(marker, allowMissingColumns=True), self.clean)
        quarantine = sl.with_bucket(sl.quarantine_rows(merged), self.buckets)
        self._replace(quarantine.unionByName(marker, allowMissingColumns=True), self.quarantine)
        totals = monthly_totals_rows(merged)
        self._replace(totals.unionByName(touched.select("bucket", _sentinel().alias("product_id")),
                                         allowMissingColumns=True), self.totals)

    def _replace(self, df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)

    def read_clean(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.clean).where(F.col("line_id").isNotNull()).select(*sl.CLEAN_COLUMNS)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantine).where(F.col("line_id").isNotNull()).select(*sl.QUARANTINE_COLUMNS)

    def read_monthly_totals(self, spark: SparkSession) -> DataFrame:
        t = spark.read.parquet(self.totals).where(F.col("product_id").isNotNull())
        return t.groupBy("product_id", "month").agg(
            F.sum("cases").alias("cases"), F.sum("lines").cast("bigint").alias("lines")
        )


def run_until_caught_up(stream: DataFrame, sink: LineSink, checkpoint: str) -> None:
    """Process every file available now, then stop; a later call resumes from the checkpoint."""
    query = (
        stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def _run(spark: SparkSession, source_dir: str, job: str) -> LineSink:
    root = workspace(spark, source_dir, job)
    sink = LineSink(root)
    # Lines of one file fall into all buckets, so each batch rewrites the whole state: merge a backlog of files at once.
    stream = line_stream(spark, f"{source_dir.rstrip('/')}/flavor_lines*.parquet", base_path=source_dir, files_per_trigger=None)
    run_until_caught_up(stream, sink, f"{root}/_checkpoint")
    return sink


def stream_sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale lines ingested as a stream into the clean line table; invalid lines go to quarantine."""
    return _run(spark, source_dir, "stream_sale_lines").read_clean(spark)


def stream_monthly_product_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuously maintained cases and lines per product and month from the sale line stream."""
    return _run(spark, source_dir, "stream_monthly_product_cases").read_monthly_totals(spark)
