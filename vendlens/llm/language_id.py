"""Language identification by known words, backing off to character n-grams.

The model holds each language's log frequency of the words seen in training.
A word that was never seen is scored by its character n-grams instead: the
longest known ones first, then progressively shorter ones at a discount.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendlens.llm.byte_bpe import small_batches
from vendlens.llm.words import bounded_sample, read_table

#: Labelled texts that the model is fitted on at most, taken in the order of a hash of the id.
TRAINING_TEXTS = 10_000

LETTERS = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Log frequencies by word and by n-gram, one column per language in ``languages``."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]
    longest: int
    known: dict[str, np.ndarray] = field(default_factory=dict)

    def word(self, word: str) -> np.ndarray:
        """Log probabilities of a word, one per language."""
        if word in self.words:
            return self.words[word]
        if word not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[word] = self.unseen(word)
        return self.known[word]

    def unseen(self, word: str) -> np.ndarray:
        marked = f"^{word}$"
        for size in range(min(self.longest, len(marked)), 0, -1):
            found = [self.grams[g] for i in range(len(marked) - size + 1) if (g := marked[i:i + size]) in self.grams]
            if 2 * len(found) > len(marked) - size:  # most of the word is known at this length
                return sum(found) / len(found)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its probability; ``und`` and 0 without letters or without a model."""
        words = Counter(LETTERS.findall((text or "").lower()))
        if not words or not self.languages:
            return "und", 0.0
        counts = np.fromiter(words.values(), float, len(words))
        scores = counts @ np.array([self.word(w) for w in words])
        # Words of a text depend on each other: a long text counts as 20 words at most.
        scores *= min(1.0, 20 / counts.sum())
        odds = np.exp(scores - scores.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _log_table(counts: dict[str, np.ndarray], totals: np.ndarray) -> dict[str, np.ndarray]:
    """Smoothed log frequencies, centred so that only differences between languages count."""
    out = {}
    for key, n in counts.items():
        logs = np.log((n + 0.1) / (totals + 0.1 * len(counts)))
        out[key] = logs - logs.mean()
    return out


def fit(texts: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", max_texts: int = TRAINING_TEXTS,
        longest: int = 4) -> LanguageModel:
    """Model from labelled texts; rows with a null text or label are left out.

    The words of at most ``max_texts`` texts are counted by Spark; what comes to
    the driver is one row per language and word of that bounded sample.
    """
    labelled = texts.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    sample = bounded_sample(labelled, F.col(id_col), max_texts).select(
        F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    rows = (
        sample.select("label", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .where(F.col("word") != "").groupBy("label", "word").count().collect()
    )
    languages = sorted({r.label for r in rows})
    column = {lang: i for i, lang in enumerate(languages)}
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for label, word, n in rows:
        words[word][column[label]] += n
        marked = f"^{word}$"
        for size in range(1, longest + 1):
            for i in range(len(marked) - size + 1):
                grams[marked[i:i + size]][column[label]] += 1 + math.log(n)
    totals = sum(words.values(), np.zeros(len(languages)))
    gram_totals = sum(grams.values(), np.zeros(len(languages)))
    often = {w: n for w, n in words.items() if n.sum() > 1}  # a word seen once says less than its n-grams
    return LanguageModel(languages, _log_table(often, totals), _log_table(dict(grams), gram_totals), longest)


def identify(df: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """``df.select(id columns, text)`` with ``lang_pred`` and ``score`` in place of the text.

    A null text, or one without a letter, is ``und`` with score 0.  Columns of the
    new names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample
    kept = [c for c in df.columns if c not in (text_col, "lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, text_col):
                found = [shared.value.predict(t) for t in part.column(text_col).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array([f[0] for f in found], pa.string()),
                     pa.array([f[1] for f in found], pa.float64())], [*kept, "lang_pred", "score"])

    schema = df.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return df.select(*kept, text_col).mapInArrow(run, schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, by a checksum of the id, is held out of the training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
