"""Hard negatives for contrastive training: rows of other labels almost as close to an anchor as its positives.

Closeness is the inner product of vectors with whole-number components.  Products are
exact and computed for several rows at once: components are shifted to be no less than
zero and written into separate bit fields of one wide number, so that one
multiplication per anchor component serves all of them, and the fields of the sum are
their scores.

Anchors are taken in blocks of a fixed size, which every task holds whole while it
reads its share of all rows.  A task keeps only the first few rows of each anchor, so
neither a common label nor a crowd of equal vectors gathers anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendlens.operators.ranking import number_rows
from vendlens.runtime import cut_lineage

#: What a component is multiplied with before it is rounded down.
SCALE = 256
#: Bytes of anchor vectors that are sent to all tasks at once, and scores worked out at once.
BLOCK_BYTES = 32 << 20
CELLS = 1 << 20
#: Whole numbers up to this many bits are exact in double precision.
EXACT_BITS = 53
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
PAIR_SCHEMA = "anchor long, positive int, id long, score long"
RESULT_COLUMNS = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors (matrix rows) with all rows, as whole numbers.

    Numbers too large for one field are multiplied one by one; products beyond the
    range of 64 bits become its nearest end.
    """
    low_a, low_r = min(anchors.min(initial=0), 0), min(rows.min(initial=0), 0)
    a, r = anchors - low_a, rows - low_r
    largest = anchors.shape[1] * int(max(a.max(initial=0), -low_a)) * int(max(r.max(initial=0), -low_r))
    width = max(1, largest.bit_length())
    fields = EXACT_BITS // width
    if not fields:
        whole = [[[int(x) for x in row] for row in side] for side in (anchors, rows)]
        return np.array([[min(max(sum(map(int.__mul__, x, y)), LOWEST), HIGHEST) for y in whole[1]] for x in whole[0]],
                        np.int64).reshape(len(anchors), len(rows))
    step = -(-len(rows) // fields)
    wide = np.zeros((step, rows.shape[1]))
    for field in range(fields):
        part = r[field * step:(field + 1) * step]
        wide[:len(part)] += part * 2.0 ** (width * field)
    sums = (a @ wide.T).astype(np.int64)
    scores = np.concatenate([sums >> width * field & (1 << width) - 1 for field in range(fields)], axis=1)[:, :len(rows)]
    shift = low_r * a.sum(axis=1)[:, None] + low_a * r.sum(axis=1)[None, :] + anchors.shape[1] * low_a * low_r
    return scores + shift.astype(np.int64)


class Leaders:
    """The first ``k`` rows offered to each anchor: highest score first, ties by smaller id."""

    def __init__(self, anchors: int, k: int):
        self.scores = np.full((anchors, k), LOWEST)
        self.ids = np.full((anchors, k), HIGHEST)

    def offer(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray, allowed: np.ndarray) -> None:
        """Take the allowed rows of a table of scores (anchors by rows) that come before an anchor's last leader."""
        last, last_id = self.scores[anchors, -1][:, None], self.ids[anchors, -1][:, None]
        place, row = np.nonzero(allowed & ((scores > last) | (scores == last) & (ids < last_id)))
        if not len(place):
            return
        k = self.scores.shape[1]
        changed = np.unique(place)
        place = np.concatenate([np.repeat(changed, k), place])
        score = np.concatenate([self.scores[anchors[changed]].ravel(), scores[place[len(changed) * k:], row]])
        ident = np.concatenate([self.ids[anchors[changed]].ravel(), ids[row]])
        order = np.lexsort((ident, ~score, place))
        first = np.searchsorted(place[order], changed)
        kept = order[first[:, None] + np.arange(k)]
        self.scores[anchors[changed]], self.ids[anchors[changed]] = score[kept], ident[kept]

    def batch(self, anchor_ids: np.ndarray, positive: int) -> pa.RecordBatch:
        anchor, place = np.nonzero(self.ids != HIGHEST)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor_ids[anchor]), pa.array(np.full(len(anchor), positive, np.int32)),
             pa.array(self.ids[anchor, place]), pa.array(self.scores[anchor, place])],
            ["anchor", "positive", "id", "score"])


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(vectors.flatten())
    return out


def usable_rows(df: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) of the rows with a label and finite components, which become whole numbers."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    whole = F.transform(vector, lambda x: F.floor(SCALE * x).cast("double"))
    return df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), whole.alias("vector"))


class Block:
    """One block of anchors, as sent to the tasks: ids, labels, vectors, and the places of each label."""

    def __init__(self, table: pa.Table):
        self.ids = table["id"].to_numpy()
        self.labels = np.array(table["label"].to_pylist(), object)
        self.vectors = matrix(table["vector"])
        self.members = {label: np.flatnonzero(self.labels == label) for label in set(self.labels)}

    def compared(self, rows: pa.RecordBatch, same_label: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(anchor places, row ids, scores, which rows have the wanted label), in pieces of bounded size."""
        ids, labels = rows.column("id").to_numpy(), np.array(rows.column("label").to_pylist(), object)
        vectors = matrix(rows.column("vector"), self.vectors.shape[1])
        anchors = np.pad(self.vectors, ((0, 0), (0, vectors.shape[1] - self.vectors.shape[1])))
        # Positives need only the rows of an anchor's own label; negatives need nearly all.
        if same_label:
            groups = [(self.members[x], np.flatnonzero(labels == x)) for x in self.members.keys() & set(labels)]
        else:
            groups = [(np.arange(len(self.ids)), np.arange(len(ids)))]
        for left, right in groups:
            step = max(1, CELLS // max(1, len(right)))
            for i in range(0, len(left), step):
                at = left[i:i + step]
                allowed = self.ids[at][:, None] != ids[right] if same_label else self.labels[at][:, None] != labels[right]
                yield at, ids[right], inner_products(anchors[at], vectors[right]), allowed


def first_rows(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of each anchor and positive over all tasks, ranked from 1."""
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), F.asc("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(rows: DataFrame, block: Block, k: int, same_label: bool, floors: np.ndarray, ceilings: np.ndarray) -> DataFrame:
    """The first ``k`` rows for each anchor and each of its score ranges, both ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = [Leaders(len(block.ids), k) for _ in floors]
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                for at, ids, scores, allowed in block.compared(batch.slice(start, 4096), same_label):
                    for lead, low, high in zip(leaders, floors, ceilings):
                        lead.offer(at, ids, scores,
                                   allowed & (scores >= low[at][:, None]) & (scores <= high[at][:, None]))
        for number, lead in enumerate(leaders):
            yield lead.batch(block.ids, number)

    return first_rows(rows.mapInArrow(run, PAIR_SCHEMA), k)


def mine_block(rows: DataFrame, block: Block, positives: int, negatives: int, percent: int) -> DataFrame:
    """The result for the anchors of one block; their positives, a few for each, pass through the driver."""
    everything = np.full((1, len(block.ids)), LOWEST), np.full((1, len(block.ids)), HIGHEST)
    near = search(rows, block, positives, True, *everything).drop("positive").toArrow()
    place = {anchor: i for i, anchor in enumerate(block.ids)}
    at = np.array([place[a] for a in near["anchor"].to_numpy()], np.int64), near["rank"].to_numpy() - 1
    # An anchor with fewer positives has empty ranges in their places.
    ids, floors, ceilings = (np.full((positives, len(block.ids)), x) for x in (0, HIGHEST, LOWEST))
    score = near["score"].to_numpy()
    ids[at[1], at[0]], ceilings[at[1], at[0]] = near["id"].to_numpy(), score
    floors[at[1], at[0]] = np.array([-(-percent * int(s) // 100) for s in score], np.int64)
    found = search(rows, block, negatives, False, floors, ceilings)
    known = rows.sparkSession.createDataFrame(pa.table({
        "anchor": near["anchor"], "positive": pa.array(at[1].astype(np.int32)), "positive_id": near["id"],
        "positive_score": near["score"]}))
    return cut_lineage(found.join(known, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score")))


def mine_hard_negatives(
    df: DataFrame, is_anchor: Callable[[Column], Column], *, id_col: str = "vec_id", vector_col: str = "embedding",
    label_col: str = "label", positives: int = 5, negatives: int = 5, percent: int = 80,
) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels that score between ``percent`` % and all of the positive.

    ``is_anchor`` says of an id whether its row is an anchor.  An anchor's positives are the first other rows of its
    label.  Rows come in order of descending score, ties by smaller id.  Rows take no part if id, label or vector is
    null or a component is null or not finite; vectors of different lengths compare as if zeros filled the shorter one.
    An anchor without positives, and a positive without such rows, are not in the result.  Ids must be unique whole
    numbers; other columns aren't read.
    """
    rows = usable_rows(df, id_col, vector_col, label_col)
    anchors = rows.where(is_anchor(F.col("id")))
    count, longest = anchors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    size = max(1, BLOCK_BYTES // (8 * max(1, longest or 0)))
    numbered = number_rows(anchors, ["id"], "number") if count > size else anchors.withColumn("number", F.lit(1))
    parts = []
    for i in range(-(-count // size)):
        block = numbered.where((F.col("number") > i * size) & (F.col("number") <= (i + 1) * size)).drop("number")
        parts.append(mine_block(rows, Block(block.toArrow()), positives, negatives, percent))
    if not parts:
        return df.sparkSession.createDataFrame([], ", ".join(f"{c} {'int' if c == 'rank' else 'long'}" for c in RESULT_COLUMNS))
    return reduce(DataFrame.unionByName, parts)
