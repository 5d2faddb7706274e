"""Preparation of a document corpus for training, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; all but
the last return the columns of documents.  ``run`` writes every stage's result as
Parquet in the shared checkpoint folder and gives it to the next one, so that a
lost executor costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendlens.llm import byte_bpe, decontamination, jaccard_join, line_dedup, quality
from vendlens.llm.words import read_table
from vendlens.runtime import checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.drop_low_quality(docs, read_table(spark, source_dir, "labels"))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that repeat earlier ones; those with nothing left but copies go."""
    count = "lines deleted here"  # no column of docs
    cleaned = line_dedup.drop_repeated_lines(docs, count_col=count)
    emptied = (F.col(count) > 0) & (F.trim("text") == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.char_length("text").cast("long")
                                                                        ).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document."""
    coded = byte_bpe.encode_texts(docs.select("doc_id", "text"), byte_bpe.default_ranks(), release=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", delete_repeated_lines),
    ("near duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
