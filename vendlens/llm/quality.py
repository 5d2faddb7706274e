"""Document quality by attention over passages (multiple-instance learning).

Labels say whether a document is good, not which passage makes it so.  Every
passage is encoded, a gated attention layer learns from the document labels how
much each counts, and the weighted sum of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendlens.llm.byte_bpe import small_batches
from vendlens.llm.words import read_table

#: Labelled texts of either label that the classifier is fitted on at most, in the order of a hash of the id.
TRAINING_TEXTS = 2_000

PASSAGE_WORDS = 100
FEATURES = 134


def passages(text: str | None) -> np.ndarray:
    """Features of each run of PASSAGE_WORDS words; an empty text has one passage of zeros.

    Shares of each ASCII character and of others, word length, and how varied the
    words, word pairs and line starts are.
    """
    words = (text or "").encode().split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES), np.float32)
    for row, start in zip(rows, range(0, len(words), PASSAGE_WORDS)):
        part = words[start:start + PASSAGE_WORDS]
        data = np.frombuffer(b" ".join(part), np.uint8)
        counts = np.bincount(data, minlength=256)
        row[:128] = np.sqrt(counts[:128] / len(data))
        row[128] = np.sqrt(counts[128:].sum() / len(data))
        row[129] = min(4.0, np.log1p(len(data) / len(part)))
        row[130] = len(set(part)) / len(part)
        row[131] = len(set(zip(part, part[1:]))) / max(1, len(part) - 1)
        row[132] = len(part) / PASSAGE_WORDS
        row[133] = 1.0
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageClassifier:
    """Weights of the encoder, the two attention gates, the attention score and the output."""

    encoder: np.ndarray
    tanh_gate: np.ndarray
    sigmoid_gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray

    @classmethod
    def start(cls, hidden: int = 32, gate: int = 16, seed: int = 11) -> PassageClassifier:
        rng = np.random.default_rng(seed)
        shapes = (FEATURES, hidden), (hidden, gate), (hidden, gate), (gate,), (hidden + 1,)
        return cls(*(rng.normal(0, shape[0] ** -0.5, shape) for shape in shapes))

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple:
        """Scores of the documents whose passages begin at ``starts``, and what the gradient needs."""
        hidden = np.tanh(rows @ self.encoder)
        t, s = np.tanh(hidden @ self.tanh_gate), _sigmoid(hidden @ self.sigmoid_gate)
        sizes = np.diff(np.append(starts, len(rows)))
        logits = (t * s) @ self.attention
        weights = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
        weights /= np.repeat(np.add.reduceat(weights, starts), sizes)
        pooled = np.add.reduceat(hidden * weights[:, None], starts)
        return _sigmoid(pooled @ self.output[:-1] + self.output[-1]), hidden, t, s, weights, pooled, sizes

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, in the order of the fields."""
        scores, hidden, t, s, weights, pooled, sizes = self.forward(rows, starts)
        error = (scores - labels) / len(labels)
        to_pooled = np.repeat(error[:, None] * self.output[:-1], sizes, axis=0)
        along = (to_pooled * hidden).sum(1)
        to_logits = weights * (along - np.repeat(np.add.reduceat(weights * along, starts), sizes))
        to_t = to_logits[:, None] * self.attention * s * (1 - t * t)
        to_s = to_logits[:, None] * self.attention * t * s * (1 - s)
        to_hidden = to_pooled * weights[:, None] + to_t @ self.tanh_gate.T + to_s @ self.sigmoid_gate.T
        return [rows.T @ (to_hidden * (1 - hidden * hidden)), hidden.T @ to_t, hidden.T @ to_s,
                (t * s).T @ to_logits, np.append(pooled.T @ error, error.sum())]

    def score(self, text: str | None) -> float:
        """Probability of label 1."""
        return float(self.forward(passages(text), np.zeros(1, int))[0][0])


def fit(texts: DataFrame, *, text_col: str = "text", label_col: str = "quality", passes: int = 30, batch: int = 64,
        ) -> PassageClassifier:
    """Classifier from a bounded table of labelled texts, whose features come to the driver.

    Rows with a null label are left out.  Without any label, every score is the
    starting one.
    """
    labelled = texts.where(F.col(label_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            rows = [passages(t).tobytes() for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(rows, pa.binary())], ["label", "rows"])

    found = labelled.mapInArrow(run, "label double, rows binary").collect()
    model = PassageClassifier.start()
    if not found:
        return model
    documents = [np.frombuffer(r.rows, np.float32).reshape(-1, FEATURES) for r in found]
    labels = np.array([r.label for r in found])
    rng = np.random.default_rng(5)
    weights = [model.encoder, model.tanh_gate, model.sigmoid_gate, model.attention, model.output]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(documents))
        for i in range(0, len(order), batch):
            chosen = order[i:i + batch]
            rows = np.concatenate([documents[j] for j in chosen])
            starts = np.cumsum([0, *(len(documents[j]) for j in chosen[:-1])])
            step += 1
            for w, g, m, v in zip(weights, model.gradients(rows, starts, labels[chosen]), means, squares):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def score_texts(df: DataFrame, model: PassageClassifier, *, text_col: str = "text") -> DataFrame:
    """``df`` with the text replaced by its ``score``; null and empty texts get the score of an empty passage.

    A column ``score`` of ``df`` is replaced too.
    """
    kept = [c for c in df.columns if c not in (text_col, "score")]
    shared = df.sparkSession.sparkContext.broadcast(model)  # a few thousand weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, text_col):
                scores = [shared.value.score(t) for t in part.column(text_col).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(scores, pa.float64())], [*kept, "score"])

    return df.select(*kept, text_col).mapInArrow(run, df.select(*kept, F.lit(0.0).alias("score")).schema)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> PassageClassifier:
    """Classifier from the documents with a quality label; a fifth, by a checksum of the id, is held out.

    At most ``max_texts`` documents of either label are used.  They are chosen in
    the table of labels, so that no other text is moved.
    """
    chosen = [labels.where(~_held_out() & (F.col("quality") == label)).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id")).limit(max_texts) for label in (0, 1)]
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, source_dir, "labels"))
    scored = score_texts(docs.select("doc_id", _held_out().alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without the texts that score below ``least``; other rows are unchanged.

    Only texts go to the Python workers, and only scores come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_on_labels(docs, labels))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text) for text in texts], dtype=float)

    return docs.where(score("text") >= least)
