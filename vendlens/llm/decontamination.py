"""Benchmark decontamination by winnowed word n-grams.

A text is contaminated where it repeats ``window`` consecutive words of a
benchmark item.  Comparing all windows would carry every word of the corpus
``window`` times, so both sides are winnowed first: of the ``gram``-word hashes
in each window only the smallest is kept (the leftmost of equal ones).  Equal
windows keep the same hash at the same place, hence every shared window shows
up when the kept hashes are joined.  A joined hash is then extended to both
sides, word by word, as far as a window around it can reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendlens.llm.words import lower_ascii, packed, read_table, run_length, unpacked
from vendlens.runtime import cut_lineage

#: Characters between words: ASCII controls, blanks and punctuation.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Most benchmark fingerprints that are sent to every executor; beyond it the join shuffles both sides.
BROADCAST_FINGERPRINTS = 200_000

#: Most suspect texts whose keys are sent to every executor.
BROADCAST_SUSPECTS = 500_000


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _positions(count: Column, step: int = 1) -> Column:
    """Every ``step``-th of the 1-based positions up to ``count``; none if it is below 1."""
    return F.when(count > 0, F.sequence(F.lit(1), F.greatest(count, F.lit(1)), F.lit(step))).otherwise(
        F.array().cast("array<int>"))


def _grams(words: Column, gram: int, step: int = 1) -> Column:
    """Hashes of ``gram`` consecutive words, at every ``step``-th position."""
    return F.transform(_positions(F.size(words) - (gram - 1), step), lambda i: F.xxhash64(F.slice(words, i, gram)))


def _context(words: Column, at: Column, gram: int, reach: int) -> Column:
    """Words around the gram at a 0-based position: before (nearest last), own and after."""
    before = F.least(at, F.lit(reach))
    return F.struct(
        F.slice(words, at - before + 1, before).alias("before"),
        F.slice(words, at + 1, gram).alias("own"),
        F.slice(words, at + gram + 1, F.lit(reach)).alias("after"),
    )


def fingerprints(df: DataFrame, keys: list[str], window: int, gram: int) -> DataFrame:
    """Winnowed hashes of ``df.words``: keys, at (0-based word position), hash and context.

    A window of ``window`` words holds ``window - gram + 1`` hashes, of which the
    leftmost smallest is kept.  Texts shorter than a window have none.
    """
    reach = window - gram

    def smallest(start: Column) -> Column:
        hashes = F.slice("grams", start, reach + 1)
        return (start + F.array_position(hashes, F.array_min(hashes)) - 2).cast("int")

    kept = F.array_distinct(F.transform(_positions(F.size("grams") - reach), smallest))
    marks = F.transform(kept, lambda at: F.struct(
        at.alias("at"), F.get("grams", at).alias("hash"), _context(F.col("words"), at, gram, reach).alias("context")))
    return (
        df.select(*keys, "words", _grams(F.col("words"), gram).alias("grams"))
        .select(*keys, F.explode(marks).alias("mark")).select(*keys, "mark.*")
    )


def _sized(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def _screened(texts: DataFrame, items: DataFrame, keys: list[str], window: int, gram: int) -> DataFrame:
    """The keys of every text and whether it can share a window at all.

    A shared window holds ``window - gram + 1`` grams in a row, so one of any that
    many positions of the text is among them: it is enough to look up that
    fraction of the text's grams among all grams of the benchmark.
    """
    known = items.select(F.explode(_grams(F.col("words"), gram)).alias("known")).distinct()
    sparse = F.concat(F.array(F.lit(None).cast("bigint")), _grams(F.col("words"), gram, window - gram + 1))
    looked_up = texts.select(*keys, F.explode(sparse).alias("hash")).join(
        _sized(known, BROADCAST_FINGERPRINTS), F.col("hash") == F.col("known"), "left")
    return (looked_up.where(F.col("hash").isNull() | F.col("known").isNotNull())
            .groupBy(*keys).agg(F.count("known").alias("shared")))


def _short_hits(docs: DataFrame, items: DataFrame, keys: list[str], window: int) -> DataFrame | None:
    """Occurrences of whole items that are shorter than a window; None if there are no such items."""
    short = items.where(F.size("words") < window)
    lengths = sorted(r[0] for r in short.select(F.size("words")).distinct().collect())  # fewer than `window` numbers
    if not lengths:
        return None

    def spans(length: int) -> Column:
        return F.transform(_positions(F.size("words") - (length - 1)), lambda i: F.struct(
            (i - 1).alias("start"), (i - 1 + length).alias("stop"), F.slice("words", i, length).alias("words")))

    found = docs.select(*keys, F.explode(F.concat(*map(spans, lengths))).alias("span"))
    return (
        found.select(*keys, "span.start", "span.stop", "span.words").alias("d")
        .join(short.alias("b"), F.col("d.words") == F.col("b.words"))
        .select(*keys, F.struct("d.start", "d.stop").alias("span"), "item_id")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 13, gram: int = 8,
                  ) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    Returns one row per distinct id and text: the id, ``n_words``, ``n_hit``
    (words inside any occurrence of a window), ``spans`` (disjoint start and end
    word positions, end exclusive) and ``item_ids`` (items with an occurring
    window, sorted as strings).  An item with fewer than ``window`` words counts
    as one window; an item or document without words, or with a null text, has
    none.  Exact repeats of a row give one row; ids may be null.  Other columns of
    either table are ignored.
    """
    if not 0 < gram < window:
        raise ValueError("gram must be at least 1 and smaller than window")
    keys = ["doc", "text_hash", "n_words"]
    words = words_of(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(F.col(text_col)).alias("text_hash"),
                        words.alias("words")).withColumn("n_words", F.size("words").cast("long"))
    items = benchmark.select(F.col(item_col).alias("item_id"), words_of(F.col(item_text_col)).alias("words")
                             ).where(F.size("words") > 0)

    screened = cut_lineage(_screened(texts, items, keys, window, gram))
    suspects = _sized(screened.where("shared > 0").select(
        F.col("doc").alias("suspect"), F.col("text_hash").alias("suspect_hash")), BROADCAST_SUSPECTS)
    long_texts = texts.join(suspects, F.col("doc").eqNullSafe(F.col("suspect"))
                            & (F.col("text_hash") == F.col("suspect_hash")), "left_semi")
    marks = fingerprints(items, ["item_id"], window, gram).select(
        "item_id", F.col("hash").alias("item_hash"), F.col("context").alias("item_context")).distinct()

    reach = window - gram
    mine, theirs = F.col("context"), F.col("item_context")
    left = run_length([F.try_element_at(mine.before, F.lit(-d)) == F.try_element_at(theirs.before, F.lit(-d))
                       for d in range(1, reach + 1)])
    right = run_length([F.get(mine.after, F.lit(d)) == F.get(theirs.after, F.lit(d)) for d in range(reach)])
    hits = (
        fingerprints(long_texts, keys, window, gram)
        .join(_sized(marks, BROADCAST_FINGERPRINTS), F.col("hash") == F.col("item_hash"))
        .where(mine.own == theirs.own)
        .select(*keys, "at", "item_id", left.alias("left"), right.alias("right"))
        .where(F.col("left") + F.col("right") >= reach)
        .select(*keys, F.struct((F.col("at") - F.col("left")).alias("start"),
                                (F.col("at") + gram + F.col("right")).alias("stop")).alias("span"), "item_id")
    )
    short = _short_hits(texts, items, keys, window)
    if short is not None:
        hits = hits.unionByName(short)
    every = screened.select(*keys, F.lit(None).cast("struct<start:int,stop:int>").alias("span"),
                            F.lit(None).cast(benchmark.schema[item_col].dataType).alias("item_id"))

    # The spans of a text are at most as many as its words times the few ways to extend; items are the benchmark's.
    found = every.unionByName(hits).groupBy(*keys).agg(
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
    none = F.array().cast("array<struct<start:int,stop:int>>")
    merged = F.aggregate(
        "spans", none,
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).stop >= s.start),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                F.try_element_at(done, F.lit(-1)).start.alias("start"),
                F.greatest(F.try_element_at(done, F.lit(-1)).stop, s.stop).alias("stop")))),
        ).otherwise(F.concat(done, F.array(F.struct(s.start.alias("start"), s.stop.alias("stop"))))))
    return (
        found.withColumn("spans", merged)
        .select(
            F.col("doc").alias(id_col), "n_words",
            F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + (s.stop - s.start)).alias("n_hit"),
            "spans", F.array_sort("item_ids").alias("item_ids"))
    )


def is_contaminated(share: int = 20) -> Column:
    """At least one word in ``share`` of the text is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the texts of which a twentieth or more repeats benchmark windows; other rows are unchanged."""
    bad = contamination(docs, benchmark).where(is_contaminated()).select(F.col("doc_id").alias("bad")).distinct()
    texts = packed(docs, F.col("doc_id").alias("id"))
    return unpacked(texts.join(bad, F.col("id").eqNullSafe(F.col("bad")), "left_anti"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark items, with a digest of the items found."""
    found = contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
        "spans")
