"""SentencePiece encoding by a table of distinct marked words, and decoding.

A text is written with a marker in place of every space and one in front.  Pieces
of the model never run on into the next marker, so every marked word is segmented
alike wherever it stands: each distinct one is merged once, and its ids go to all
its places in the texts.  A model whose pieces do run across markers has each whole
text as its only word.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendlens.llm.byte_bpe import PieceTable, extended, list_column, small_batches, with_column
from vendlens.llm.words import read_table

MARK = "▁"
#: What an id of no known text decodes to.
UNKNOWN = " ⁇ "


def word_pattern(pieces: list[str]) -> re.Pattern:
    """Splits a marked text into the parts that no piece crosses.

    Besides the places before a marker, these are the ones around characters
    that stand in no longer piece, such as line ends.
    """
    longer = [p for p in pieces if len(p) > 1]
    if any(MARK in p.lstrip(MARK) for p in longer):
        return re.compile("(?s).+")
    inner = "".join(re.escape(c) for c in sorted(set("".join(longer)) - {MARK}))
    return re.compile(f"(?s){MARK}*[{inner}]+|{MARK}+|." if inner else f"(?s){MARK}+|.")


class PieceModel:
    """Segments words and joins pieces; one per worker process."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = library.normalize
        self.end = library.eos_id()
        self.unknown = library.unk_id()
        every = range(library.get_piece_size())
        names = [library.id_to_piece(i) for i in every]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in every]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        self.costs = {name: -library.get_score(i) for name, i in self.ids.items()}
        self.bytes = [self.single_byte(library, value) for value in range(256)]
        self.pattern = word_pattern(list(self.ids))
        self.table = np.array([name.replace(MARK, " ").encode() for name in names], object)
        self.table[[i for i in every if library.is_control(i)]] = b""
        self.table[self.unknown] = UNKNOWN.encode()
        for value, i in enumerate(self.bytes):
            if i != self.unknown:
                self.table[i] = bytes([value])
        #: Ids whose leading space the decoder takes back at the start of a text.
        self.marked = np.array([name.startswith(MARK) for name in names])
        self.silent = np.array([library.is_control(i) for i in every])
        self.words = PieceTable(self.encode_word)

    def single_byte(self, library: sentencepiece.SentencePieceProcessor, value: int) -> int:
        """Id of the piece that stands for one byte; the unknown id in a model without such pieces."""
        return library.piece_to_id(f"<0x{value:02X}>")

    def segment(self, word: str) -> list[str]:
        """Pieces of a word: neighbours merge while a piece results, the likeliest first, then the leftmost."""
        parts: list[str | None] = list(word)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts)))
        costs = self.costs
        merges = [(costs[pair], i, pair) for i, pair in enumerate(map("".join, zip(parts, parts[1:]))) if pair in costs]
        heapq.heapify(merges)
        while merges:
            _, i, merged = heapq.heappop(merges)
            j = after[i]
            if parts[i] is None or j == len(parts) or parts[i] + parts[j] != merged:
                continue
            parts[i], parts[j] = merged, None
            after[i] = after[j]
            before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts) and (pair := parts[left] + parts[right]) in costs:
                    heapq.heappush(merges, (costs[pair], left, pair))
        return [part for part in parts if part is not None]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word; a character outside the model gives one id for each of its bytes."""
        ids: list[int] = []
        for part in self.segment(word):
            if part in self.ids:
                ids.append(self.ids[part])
            else:
                ids += [self.bytes[value] for value in part.encode()]
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text and the end id."""
        words = self.pattern.findall(self.normalize(text))
        return np.append(np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32), np.int32(self.end))

    def decode(self, ids: np.ndarray) -> str:
        """Text of a list of ids; each byte that is no UTF-8 becomes U+FFFD.

        Control ids say nothing, not even where they part the bytes of a character.
        """
        said = ids[~self.silent[ids]]
        text = b"".join(self.table[said].tolist()).decode("utf-8", "vendlens-each-byte")
        return text[1:] if len(said) and self.marked[said[0]] else text


codecs.register_error("vendlens-each-byte", lambda error: ("\ufffd", error.start + 1))


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


_loaded: dict[str, PieceModel] = {}


def piece_model(name: str) -> PieceModel:
    """The worker's model of a file that Spark has sent to it."""
    if name not in _loaded:
        with open(SparkFiles.get(name), "rb") as f:
            _loaded[name] = PieceModel(f.read())
    return _loaded[name]


def encode_texts(df: DataFrame, model_path: str, *, text_col: str = "text", ids_col: str = "ids",
                 decoded_col: str | None = None) -> DataFrame:
    """``df`` with the ids of each whole text, closed by the end id; null and empty texts have that alone.

    Rows are independent: order, repeats and other columns stay as they are,
    but for a column of the name ``ids_col``, which is replaced.  With
    ``decoded_col``, the ids are decoded again into that column, by the worker that
    has them, which saves a second worker per task.
    """
    df.sparkSession.sparkContext.addFile(model_path)
    schema = extended(df, ids_col, T.ArrayType(T.IntegerType()))
    if decoded_col:
        schema = T.StructType([f for f in schema if f.name != decoded_col]).add(decoded_col, T.StringType())
    name = os.path.basename(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(name)
        for batch in batches:
            for part in small_batches(batch, text_col):
                ids = [model.encode(text or "") for text in part.column(text_col).to_pylist()]
                part = with_column(part, ids_col, list_column(ids, pa.int32()))
                if decoded_col:
                    part = with_column(part, decoded_col, pa.array([model.decode(x) for x in ids], pa.string()))
                yield part

    return df.mapInArrow(run, schema)


def decode_ids(df: DataFrame, model_path: str, *, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``df`` with the text of each list of ids; null lists give an empty text."""
    df.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(name)
        for batch in batches:
            for part in small_batches(batch, ids_col):
                texts = [model.decode(np.asarray(x.values)) if x.is_valid else "" for x in part.column(ids_col)]
                yield with_column(part, text_col, pa.array(texts, pa.string()))

    return df.mapInArrow(run, extended(df, text_col, T.StringType()))


def piece_encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of ids and digests of the ids and of the decoded text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, default_model(), decoded_col="text").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))
