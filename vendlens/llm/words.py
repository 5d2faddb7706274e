"""Text expressions shared by the corpus operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendlens.runtime import checkpoint_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Lists of whole numbers take about half the space here that they take in a
    checkpoint, less still when they ascend.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/lists-{uuid.uuid4().hex}"
    packing = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false", "compression": "zstd"}
    df.write.options(**packing).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    ``lower`` changes letters beyond A-Z too, so it serves only texts without
    any; it is several times faster than ``translate`` there.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def run_length(conditions: list[Column]) -> Column:
    """How many of ``conditions`` hold before the first that doesn't (null counts as not holding)."""
    length = F.lit(len(conditions))
    for i in reversed(range(len(conditions))):
        length = F.when(F.coalesce(conditions[i], F.lit(False)), length).otherwise(F.lit(i))
    return length


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """The ``rows`` rows of ``df`` whose ``key`` hashes lowest, and any that repeat the last of these keys.

    Only hashes are sorted; the rows themselves are filtered where they are read.
    """
    hashes = df.select(F.xxhash64(key).alias("hash")).orderBy("hash").limit(rows)
    last = hashes.agg(F.max("hash")).first()[0]
    return df.where(F.xxhash64(key) <= F.lit(last)) if last is not None else df.limit(0)


def packed(df: DataFrame, *columns: Column) -> DataFrame:
    """``df`` as one struct column ``row`` beside ``columns``, so that names in it can't clash with a join's."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), *columns)


def unpacked(df: DataFrame, **columns: Column) -> DataFrame:
    """The columns of ``row``, with ``columns`` replaced where the name exists and appended where it doesn't."""
    names = df.select("row.*").columns
    replaced = [columns.get(c, F.col("row")[c]).alias(c) for c in names]
    return df.select(*replaced, *[v.alias(k) for k, v in columns.items() if k not in names])
