"""Removal of passages that repeat earlier text, by digests of windows of lines.

A passage is a run of whole lines with at least ``min_words`` words.  Every run
of that size contains a whole window: the lines that begin within ``min_words``
words of the window's first line.  Windows begin and end at every line, and each
carries a digest of all its lines, so equal passages carry equal digests wherever
they occur.  None are left out, as winnowing would: together the windows cover a
repeated run to its first and last line, and no match has to be extended by
comparing lines.  Each window is joined to the earliest equal one; pairs of later
positions are never formed, however common a line is.  The first occurrence
stays, later ones are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendlens.llm.words import packed, read_table, unpacked
from vendlens.runtime import cut_lineage


def _line_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line with words: doc, text_hash, line (0-based), hash, n_words."""
    lines = F.transform(F.split(F.col(text_col), "\n"), lambda x: F.trim(x))
    return (
        docs.where(F.col(text_col).isNotNull())
        .select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(lines))
        .where(F.col("col") != "")
        .select("doc", "text_hash", F.col("pos").alias("line"), F.xxhash64("col").alias("hash"),
                F.size(F.split("col", r"\s+")).alias("n_words"))
    )


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """Windows of at least ``min_words`` words that begin or end at each line.

    One row per window: doc, text_hash, first and last line, digest (of all its
    lines in order) and mark (its smallest line hash, a second key beside the digest).
    """
    by_doc = Window.partitionBy("doc", "text_hash")
    running = by_doc.orderBy("line")
    placed = (
        lines.withColumn("stop", F.sum("n_words").over(running.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("stop") - F.col("n_words"))
    )
    ahead = by_doc.orderBy("start").rangeBetween(0, min_words - 1)
    behind = by_doc.orderBy("stop").rangeBetween(1 - min_words, 0)
    rows = placed.select(
        "doc", "text_hash", "start", "stop",
        *[c for name, w in (("ahead", ahead), ("behind", behind)) for c in (
            F.min("hash").over(w).alias(f"{name}_mark"),
            F.xxhash64(F.collect_list("hash").over(w)).alias(f"{name}_digest"),
            F.min("line").over(w).alias(f"{name}_first"),
            F.max("line").over(w).alias(f"{name}_last"),
            F.min("start").over(w).alias(f"{name}_start"),
            F.max("stop").over(w).alias(f"{name}_stop"))])
    window = F.explode(F.array(*[
        F.struct(*[F.col(f"{name}_{c}").alias(c) for c in ("mark", "digest", "first", "last", "start", "stop")])
        for name in ("ahead", "behind")]))
    return (
        rows.select("doc", "text_hash", window.alias("w"))
        .where(F.col("w.stop") - F.col("w.start") >= min_words)
        .select("doc", "text_hash", F.col("w.first").alias("first"), F.col("w.last").alias("last"),
                F.col("w.mark").alias("mark"), F.col("w.digest").alias("digest"))
        .distinct()
    )


def repeated_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Windows of lines that occur earlier in the corpus: doc, text_hash, spans of (first, last) lines.

    Earlier means a smaller id, then a smaller line number; null ids come first.
    """
    windows = cut_lineage(_windows(_line_table(docs, id_col, text_col).distinct(), min_words))
    place = F.struct("doc", "text_hash", "first", "last")
    origins = cut_lineage(
        windows.groupBy("mark", "digest").agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
        .where(F.col("origin") != F.col("latest")).select("mark", "digest", "origin"))
    own = F.col("doc").eqNullSafe(F.col("origin.doc")) & (F.col("text_hash") == F.col("origin.text_hash"))
    # Where a text repeats lines on and on, a later window may overlap the first one, which stays whole.
    first = F.when(own, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    return (
        windows.join(origins, ["mark", "digest"])
        .select("doc", "text_hash", first.alias("first"), "last").where(F.col("first") <= F.col("last"))
        .groupBy("doc", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("spans")))


def drop_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                        count_col: str = "n_deleted") -> DataFrame:
    """``docs`` with later copies of repeated passages deleted from the text, and the number of lines in ``count_col``.

    A passage is a run of whole lines (compared without blanks at their ends)
    with ``min_words`` words or more that occurs earlier in the corpus or in the
    same text.  Blank lines inside a deleted run go with it.  Every row stays: a
    text that only repeats others becomes empty, a null text stays null, and
    exact repeats of a row count as one text.
    """
    runs = repeated_runs(docs, id_col=id_col, text_col=text_col, min_words=min_words).select(
        "doc", "text_hash",
        F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.first, s.last)))).alias("gone"))
    texts = packed(docs, F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    joined = texts.join(runs, F.col("id").eqNullSafe(F.col("doc")) & (F.col("hash") == F.col("text_hash")), "left")
    lines = F.split(F.col("row")[text_col], "\n")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")), lambda i: F.get(lines, i))
    return unpacked(joined, **{
        text_col: F.when(F.col("gone").isNull(), F.col("row")[text_col]).otherwise(F.array_join(kept, "\n")),
        count_col: F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long")})


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the passages deleted that repeat earlier text."""
    return drop_repeated_lines(read_table(spark, source_dir, "documents")).select("doc_id", "n_deleted", "text")
