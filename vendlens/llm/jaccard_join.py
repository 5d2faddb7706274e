"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two sets link if their overlap is large (T occurrences), so a document must
share most of its shingles.  That gives three steps, none of which loses a link:

1. Screening.  Of each set the shingles with the smallest hashes are looked up
   in the corpus.  A document has a partner only if enough of them occur in
   another set; most documents end here.
2. Blocks.  What is left is indexed by shingle.  With the rarest shingles first,
   linked documents share an entry in the short lists; documents connected by
   such entries form a block.
3. T-occurrence search in each block: the short inverted lists are merged,
   counting how often a document occurs.  No long lists are built: each document
   found in a short one is compared with the other as a whole set, unless both are
   connected already, and those that reach the overlap are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendlens.llm.byte_bpe import small_batches
from vendlens.llm.components import connected_components
from vendlens.llm.words import packed, read_table, stored, unpacked
from vendlens.runtime import cut_lineage

#: Documents of a block that are searched in one task; larger blocks are searched part against part.
PART = 4_000

#: Bits of a hash that are kept once a text's shingles are counted: enough to compare sets, fewer to move.
KEPT_BITS = 44

#: Bytes of text whose shared hashes are settled at once.
SETTLED_BYTES = 64 << 20

#: Words of a text that are hashed at once.
PART_WORDS = 100_000

BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64)
FACTOR = np.uint64(6364136223846793005)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """At least the first ``n`` powers of FACTOR, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        _powers = np.full(2 * n, FACTOR)
        _powers[0] = 1
        _powers = np.multiply.accumulate(_powers)
    return _powers


def shingle_hashes(text: str | None, size: int = 5) -> np.ndarray:
    """Ascending 64-bit hashes of a text's distinct ``size``-word shingles.

    Words are separated by ASCII white space and compared with A-Z lower-cased.
    A text with fewer words is one shingle; without words it has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.int64)
    size = min(size, len(words))
    # Very long texts are hashed in parts, which keeps the tables of powers short.
    parts = [_window_hashes(words[i:i + PART_WORDS + size - 1], size) for i in range(0, len(words) - size + 1, PART_WORDS)]
    return np.unique(np.concatenate(parts))


def _window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, wherever it stands."""
    letters = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    power = powers(len(letters))
    # Running polynomial sums: the difference over a shingle, brought to one common power, is its hash.
    sums = np.cumsum(BYTE_CODES[letters] * power[:len(letters)], dtype=np.uint64)[letters == 32]
    ends = np.flatnonzero(letters == 32)
    before = np.concatenate((np.zeros(1, np.uint64), sums[:-1]))
    starts = np.concatenate((np.zeros(1, np.int64), ends[:-1] + 1))
    count = len(words) - size + 1
    return _mixed((sums[size - 1:] - before[:count]) * _inverse_powers(starts[:count])).view(np.int64)


def _inverse_powers(exponents: np.ndarray) -> np.ndarray:
    """FACTOR to the power of minus each exponent, modulo 2**64."""
    global _inverses
    if len(_inverses) <= exponents[-1]:
        _inverses = np.full(2 * int(exponents[-1]) + 2, np.uint64(pow(int(FACTOR), -1, 2**64)))
        _inverses[0] = 1
        _inverses = np.multiply.accumulate(_inverses)
    return _inverses[exponents]


_inverses = np.ones(1, np.uint64)


def _at_least(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The least overlap of a set of ``n`` with any partner."""
    return -(-n * percent // 100)


def signatures(docs: DataFrame, size: int, percent: int, extra: int = 10) -> DataFrame:
    """One row per text: doc, digest of its set, n_shingles and what to look up in the corpus.

    Two linked sets share ``k`` of their ``n - overlap + k`` smallest hashes; ``k``
    is ``extra`` percent of a set.  Hashes that two sets of the same batch share
    are settled there: ``known`` counts them, and one text tells the others
    (``shared``).  The rest is ``open``.
    """
    names = ["doc", "digest", "n_shingles", "known", "open", "shared"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole, "text", SETTLED_BYTES):
                sizes, digests, lengths, heads = [], [], [], [np.empty(0, np.int64)]
                for part in small_batches(batch, "text", 1 << 20):
                    own = []
                    for text in part.column("text").to_pylist():
                        s = shingle_hashes(text, size)
                        sizes.append(len(s))
                        digests.append(_digest(s))
                        own.append(_narrow(s)[:len(s) - _at_least(len(s), percent) + max(1, len(s) * extra // 100)])
                    lengths += map(len, own)
                    heads.append(np.concatenate(own))
                settled = _settled(np.array(digests), np.array(lengths), np.concatenate(heads))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc"), pa.array(digests, pa.int64()), pa.array(sizes, pa.int64()), *settled], names)

    longs = "cast(array() as array<bigint>)"
    schema = docs.selectExpr("doc", "0L digest", "0L n_shingles", "0L known", f"{longs} open", f"{longs} shared").schema
    return docs.select("doc", "text").mapInArrow(run, schema)


def _settled(digests: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """``known``, ``open`` and ``shared`` of texts whose looked-up hashes stand one after another in ``hashes``."""
    texts = np.repeat(np.arange(len(digests), dtype=np.int32), lengths)
    is_first = np.zeros(len(digests), bool)
    is_first[np.unique(digests, return_index=True)[1]] = True
    counts = is_first[texts]
    ordered = np.sort(hashes[counts])
    common = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    is_common = np.isin(hashes, common)
    tellers = np.flatnonzero(is_common & counts)
    tellers = np.sort(tellers[np.unique(hashes[tellers], return_index=True)[1]])

    def lists(chosen: np.ndarray) -> pa.Array:
        ends = np.cumsum(np.bincount(texts[chosen], minlength=len(digests)))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(hashes[chosen]))

    return pa.array(np.bincount(texts[is_common], minlength=len(digests))), lists(~is_common), lists(tellers)


def _narrow(hashes: np.ndarray) -> np.ndarray:
    return np.unique(hashes & ((1 << KEPT_BITS) - 1))


def _digest(hashes: np.ndarray) -> int:
    """Hash of a whole set; 0 for the empty one."""
    if not len(hashes):
        return 0
    placed = _mixed(hashes.view(np.uint64) + np.arange(len(hashes), dtype=np.uint64) * FACTOR)
    return int(_mixed(np.array([placed.sum(dtype=np.uint64)])).view(np.int64)[0])


def _candidates(signed: DataFrame, percent: int, extra: int = 10) -> DataFrame:
    """Digests of the sets that can have a partner, each with one text that has it: digest, doc."""
    rows = signed.select("digest", F.lit(False).alias("told"), F.explode("open").alias("hash")).unionByName(
        signed.select("digest", F.lit(True).alias("told"), F.explode("shared").alias("hash")))
    # After the batches have settled their own, a hash comes once from each batch, however many texts have it.
    same = Window.partitionBy("hash")
    elsewhere = rows.select("digest", "told", (
        F.max("told").over(same) | (F.min("digest").over(same) != F.max("digest").over(same))).alias("found"))
    looked_up = elsewhere.where("found and not told").groupBy("digest").agg(F.count("*").alias("n"))
    sets = signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc").alias("doc"), F.max("n_shingles").alias("n_shingles"), F.max("known").alias("known"))
    smallest = F.ceil(F.col("n_shingles") * percent / 100)
    needed = F.greatest(F.lit(1), F.floor(smallest * extra / 100))
    return (sets.join(looked_up, "digest", "left")
            .where(F.col("known") + F.coalesce("n", F.lit(0)) >= needed).select("digest", "doc"))


def _set_table(docs: DataFrame, size: int) -> DataFrame:
    """digest, n and hashes of each text of ``docs`` (digest, text) that has this digest; rows that share an id may not."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text"):
                digests = part.column("digest").to_numpy()
                sets = [shingle_hashes(t, size) for t in part.column("text").to_pylist()]
                own = np.array([_digest(s) == digest for s, digest in zip(sets, digests)], bool)
                sets = [s for s, is_own in zip(sets, own) if is_own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests[own]), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_narrow(s) for s in sets], pa.list_(pa.int64()))], ["digest", "n", "hashes"])

    return docs.select("digest", "text").mapInArrow(run, "digest long, n long, hashes array<bigint>")


def _blocks(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Index entries of the sets (digest, n, lists), and the blocks of those that share rare ones (digest, block).

    ``lists`` holds the shingles that other sets have too, the one with the
    shortest inverted list first.  A set that repeated rows bring twice counts once.
    """
    entries = sets.select("digest", "n", F.explode("hashes").alias("hash"))
    lengths = cut_lineage(entries.groupBy("hash").agg(F.count("*").alias("length")).where("length > 1"))
    listed = stored(
        entries.join(lengths, "hash").groupBy("digest", "n")
        .agg(F.array_sort(F.collect_set(F.struct("length", "hash"))).getField("hash").alias("lists")))
    # One of the n - overlap + 1 rarest shingles is shared; those that only this set has come first.
    rarest = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("lists"))
    heads = cut_lineage(listed.where(rarest > 0).select(
        "digest", F.explode(F.slice("lists", 1, rarest.cast("int"))).alias("hash")))
    lowest = cut_lineage(heads.groupBy("hash").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
                         .where("low < high").select("hash", "low"))
    stars = heads.join(lowest, "hash").select(F.col("low").alias("a"), F.col("digest").alias("b")).distinct()
    members = connected_components(stars)
    return listed, cut_lineage(members.select(F.col("node").alias("digest"), F.col("component").alias("block")))


def search(frame: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that join the sets of a block: (digest, smallest digest it is connected with).

    ``frame`` has digest, n, lists and part; if it holds two parts, only sets of
    different parts are compared.  Sets that are connected already aren't compared again.
    """
    frame = frame.sort_values("digest").reset_index(drop=True)
    hashes = frame.lists.to_list()
    ordered = [np.sort(h) for h in hashes]
    n, parts = frame.n.to_numpy(), frame.part.to_numpy()
    two_parts = parts.min() != parts.max()
    index: dict[int, list[int]] = {}
    parent = list(range(len(frame)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for i in np.argsort(n, kind="stable").tolist():
        least = int(_at_least(int(n[i]), percent))
        alone = int(n[i]) - len(hashes[i])
        # The overlap may miss n - least shingles; the longest lists, beyond those, needn't be merged.
        short = hashes[i][:max(0, int(n[i]) - least + 1 - alone)].tolist()
        seen = [np.array(index[h]) for h in short if h in index]
        if seen:
            candidates, hits = np.unique(np.concatenate(seen), return_counts=True)
            for j in candidates[np.argsort(-hits, kind="stable")].tolist():
                if (two_parts and parts[i] == parts[j]) or n[j] * 100 < percent * n[i] or root(i) == root(j):
                    continue
                at = np.searchsorted(ordered[j], ordered[i])
                both = int((ordered[j][np.minimum(at, len(ordered[j]) - 1)] == ordered[i]).sum())
                if 100 * both >= percent * (n[i] + n[j] - both):
                    low, high = sorted((root(i), root(j)))
                    parent[high] = low
        for h in short:
            index.setdefault(h, []).append(i)
    digests = frame.digest.to_list()
    return [(digests[i], digests[root(i)]) for i in range(len(frame)) if root(i) != i]


def _links(listed: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each block; only here do the entries meet their blocks, so they are stored once."""
    sizes = blocks.groupBy("block").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    members = cut_lineage(blocks.join(sizes, "block"))
    placed = (
        listed.join(members, "digest").withColumn("part", F.pmod("digest", "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other", "parts"))
    return placed.groupBy("block", "low", "high").applyInPandas(
        lambda frame: pd.DataFrame(search(frame, percent), columns=["a", "b"]), "a long, b long")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 75) -> DataFrame:
    """Every row's id with ``n_shingles`` and ``component_id``.

    Texts link when the Jaccard similarity of their sets of ``size``-word shingles
    is ``percent`` or more; a component is named by its smallest id.  Texts without
    words, null ones included, link with nothing.  Equal texts are in one
    component, exact repeats of a row too; null ids are never a component's name
    while another id is there.  A text that stands only under null ids links with
    equal texts alone.  Rows that share an id are told apart by their texts.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    signed = stored(signatures(texts, size, percent))
    candidates = cut_lineage(_candidates(signed, percent))
    if candidates.count() <= 1_000_000:  # 16 bytes each
        candidates = F.broadcast(candidates)
    sets = stored(_set_table(texts.join(candidates, "doc"), size))
    links = cut_lineage(_links(*_blocks(sets, percent), percent))
    groups = connected_components(links).select(F.col("node").alias("digest"), F.col("component").alias("group"))
    # A class of equal sets is named first, so that very large ones meet as one row each.
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    grouped = classes.join(groups, "digest", "left").withColumn("group", F.coalesce("group", "digest"))
    named = grouped.groupBy("group").agg(F.min("first").alias("component"), F.sum("copies").alias("copies"))
    names = cut_lineage(grouped.select("digest", "group").join(named.where("copies > 1"), "group").select("digest", "component"))
    return signed.select("doc", "digest", "n_shingles").join(names, "digest", "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.coalesce("component", "doc").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest ``doc_id``; rows are unchanged."""
    later = near_duplicates(docs).where("component_id <> doc_id").select(F.col("doc_id").alias("later"))
    return unpacked(packed(docs, F.col("doc_id").alias("id")).join(later, F.col("id") == F.col("later"), "left_anti"))


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
