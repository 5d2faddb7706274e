"""Token counts per field or section of a document that is encoded once, as a whole.

Encoding sections on their own gives other tokens than training sees, so the
whole text is encoded and each token is placed by its span.  Both the tokens'
and the sections' spans are sorted, which makes their interval join a binary
search.  A token that crosses a bound belongs to the section that holds its
first byte, hence the counts of a document's sections add up to its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendlens.llm.byte_bpe import (
    Transducer, default_ranks, extended, list_column, share_ranks, small_batches, transducer, with_column)
from vendlens.llm.words import read_table


def section_tokens(sections: list[str], coder: Transducer) -> np.ndarray:
    """Tokens of the joined sections whose first byte lies in each of them."""
    sizes = coder.sizes[coder.encode("".join(sections))]
    starts = np.cumsum(sizes) - sizes
    ends = np.cumsum([len(s.encode()) for s in sections])
    return np.diff(np.searchsorted(starts, ends), prepend=0).astype(np.int32)


def count_by_section(df: DataFrame, ranks_path: str, *, sections_col: str = "sections", counts_col: str = "counts",
                     ) -> DataFrame:
    """``df`` with the number of tokens of each section.

    ``sections_col`` holds a document's fields or sections in order, as strings
    that make up the whole text when joined.  Null sections count as empty, empty
    ones have 0 tokens, and a null or empty list gives an empty list.
    """
    name = share_ranks(df.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = transducer(name)
        for batch in batches:
            for part in small_batches(batch, sections_col):
                counts = [section_tokens([s or "" for s in sections], coder) if sections else np.empty(0, np.int32)
                          for sections in part.column(sections_col).to_pylist()]
                yield with_column(part, counts_col, list_column(counts, pa.int32()))

    return df.mapInArrow(run, extended(df, counts_col, T.ArrayType(T.IntegerType())))


def line_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each line of every document; a line break belongs to the line that it ends.

    A document with a null text has one row, without a line and with 0 tokens.
    """
    docs = read_table(spark, source_dir, "documents")
    lines = docs.select("doc_id", F.split("text", r"(?<=\n)").alias("sections"))
    counted = count_by_section(lines, default_ranks()).select("doc_id", F.posexplode_outer("counts"))
    return counted.select("doc_id", F.col("pos").alias("line"), F.coalesce("col", F.lit(0)).cast("long").alias("n_tokens"))
