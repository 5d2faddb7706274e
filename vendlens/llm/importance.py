"""Importance resampling of documents towards a target corpus.

Every n-gram falls into one of a fixed number of buckets.  A bucket's gain is the
log ratio of its smoothed frequencies in the target and in the documents, a
document's weight is the mean gain of its n-grams, and documents are drawn without
replacement by weight and a reproducible Gumbel noise.

Words are counted in NumPy.  An open-addressed table interns the n-grams of a batch:
their 64-bit hashes say where to look, their bytes whether it is the same n-gram.
Buckets are worked out once per slot, and every occurrence reads its gain through
the number of its slot.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendlens.llm.byte_bpe import extended, small_batches, with_column
from vendlens.llm.words import read_table
from vendlens.operators.ranking import number_rows
from vendlens.runtime import cut_lineage

#: Number of buckets, the longest n-gram in words, and the scale at which gains become whole numbers.
BUCKETS = 10_000
LONGEST = 1
SCALE = 1000

#: Maps A-Z to a-z and every ASCII byte that is no letter or digit to a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def ngrams(texts: list[str | None], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of 1 to ``longest`` words of each text, as bytes, and how many each text has."""
    grams: list[bytes] = []
    ends = [0]
    for text in texts:
        words = (text or "").encode().translate(WORD_BYTES).split()
        grams += words
        for n in range(2, longest + 1):
            grams += map(b" ".join, zip(*(words[i:] for i in range(n))))
        ends.append(len(grams))
    array = np.empty(len(grams), object)
    array[:] = grams
    return array, np.diff(ends)


class GramTable:
    """The distinct n-grams of one batch in an open-addressed table.

    ``slots`` holds the slot of each occurrence.  By slot, ``bucket`` holds the
    n-gram's bucket and ``count`` its occurrences.
    """

    def __init__(self, grams: np.ndarray, buckets: int, hash_of=xxhash.xxh64_intdigest):
        size = 1 << (2 * len(grams)).bit_length()
        keys = np.fromiter(map(hash_of, grams), np.uint64, len(grams))
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        owner = np.full(size, -1)
        waiting = np.arange(len(grams))
        while len(waiting):
            # All that look at a free slot take it at once; the last one owns it, and the others compare with it.
            at = self.slots[waiting]
            free = owner[at] < 0
            owner[at[free]] = waiting[free]
            held = owner[at]
            same = keys[held] == keys[waiting]
            same[same] = grams[held[same]] == grams[waiting[same]]
            waiting = waiting[~same]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = [zlib.crc32(gram) % buckets for gram in grams[owner[used]]]
        self.count = np.bincount(self.slots, minlength=size)


def bucket_counts(df: DataFrame, *, text_col: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, count) of all n-grams of whole texts; each task adds its batches up before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in small_batches(batch, text_col):
                table = GramTable(ngrams(part.column(text_col).to_pylist(), longest)[0], buckets)
                np.add.at(total, table.bucket, table.count)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "count"])

    parts = df.select(text_col).mapInArrow(run, "bucket bigint, count bigint")
    return parts.groupBy("bucket").agg(F.sum("count").alias("count"))


def bucket_gains(source: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> np.ndarray:
    """Whole-number log ratio of the smoothed frequencies of each bucket in the target and in the source."""
    all_source, all_target = sum(source.values()) + buckets, sum(target.values()) + buckets
    return np.array([
        math.floor(SCALE * math.log((target.get(b, 0) + 1) * all_source / ((source.get(b, 0) + 1) * all_target)))
        for b in range(buckets)], np.int64)


def weigh(df: DataFrame, target: DataFrame, *, text_col: str = "text", target_text_col: str = "text",
          longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """``df`` with ``n_features``, the n-grams of each whole text, and ``weight``, the floored mean of their gains.

    Null and empty texts have no n-grams and weight 0.  Columns of these names are
    replaced; other columns, repeated rows and their order stay as they are.  Only
    one number per bucket comes to the driver.
    """
    source = dict(bucket_counts(df, text_col=text_col, longest=longest, buckets=buckets).collect())
    wanted = dict(bucket_counts(target, text_col=target_text_col, longest=longest, buckets=buckets).collect())
    gains = bucket_gains(source, wanted, buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, text_col):
                grams, n = ngrams(part.column(text_col).to_pylist(), longest)
                table = GramTable(grams, buckets)
                reached = np.concatenate([[0], np.cumsum(gains[table.bucket][table.slots])])
                ends = np.cumsum(n)
                weight = (reached[ends] - reached[ends - n]) // np.maximum(n, 1)
                part = with_column(part, "n_features", pa.array(n, pa.int64()))
                yield with_column(part, "weight", pa.array(weight, pa.int64()))

    return df.mapInArrow(run, extended(df.drop("weight"), "n_features", T.LongType()).add("weight", T.LongType()))


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in the scale of weights, the same for the same seed and key at every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-SCALE * F.log(-F.log(uniform))).cast("long")


def draw(weighted: DataFrame, *, id_col: str = "doc_id", percent: int = 10, least: int = 20, seed: int = 2024) -> DataFrame:
    """(id, n_features, weight, score, rank) of every row; ``rank`` is null where a row isn't drawn.

    Of the rows with at least ``least`` n-grams, ``percent`` in a hundred are drawn:
    those with the highest scores, ties to the smaller id.  Rows are ranked by a
    distributed sort of these few columns, so no task ever holds them all.  A null
    id has no noise, hence no score, and is never drawn; rows of one id are ranked
    in any order.
    """
    score = F.col("weight") + noise(F.col(id_col), seed)
    able = (F.col("n_features") >= least) & F.col(id_col).isNotNull()
    scored = cut_lineage(weighted.select(id_col, "n_features", "weight", score.alias("score"), able.alias("_able")))
    drawn = scored.where("_able").count() * percent // 100
    ranked = number_rows(scored, [F.desc("_able"), F.desc("score"), F.asc(id_col)], "_rank")
    return ranked.select(id_col, "n_features", "weight", "score",
                         F.when(F.col("_rank") <= drawn, F.col("_rank")).alias("rank"))


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's weight and score towards the benchmark texts, and the ranks of the tenth that is drawn."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return draw(weigh(docs, read_table(spark, source_dir, "benchmark")).drop("text"))
