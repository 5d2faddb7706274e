"""Byte-level BPE encoding by a lazily built transducer, and streaming decoding.

The merge ranks define which token sequences are encodings: a sequence is one
exactly if every two neighbours encode to themselves.  That makes encoding a
left-to-right job.  After each byte the transducer keeps, for every place where
a longer token may still have begun, the tokens up to that place; tokens that
all of them share are final and leave as output, so the lookahead is bounded by
the longest token.  Such a set is one state; states and their transitions are
built when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendlens.llm.words import read_table

#: Splits a text into the pieces that are encoded on their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Transitions and pieces that a worker holds before it starts afresh; what it forgets is worked out again.
#: A transition takes about five times the memory of a piece.
TRANSITIONS = 200_000
PIECES = 200_000
#: Characters of the longest piece that is held.
PIECE_LENGTH = 64


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class PieceTable(dict):
    """Token ids of pieces, as bytes; a piece is encoded when it is first looked up."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(piece), np.int32).tobytes()
        if len(piece) <= PIECE_LENGTH:
            if len(self) >= PIECES:
                self.clear()
            self[piece] = ids
        return ids


class Transducer:
    """Encodes pieces of text; one per worker process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = np.zeros(max(self.tokens, default=0) + 1, np.int64)
        self.sizes[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        self.nodes: list[dict[int, int]] = [{}]  # prefix tree over the tokens; node 0 is its root
        self.ends: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if byte not in self.nodes[node]:
                    self.nodes[node][byte] = len(self.nodes)
                    self.nodes.append({})
                    self.ends.append(None)
                node = self.nodes[node][byte]
            self.ends[node] = rank
        self.halves: dict[int, tuple[int, int]] = {}
        self.pieces = PieceTable(self.encode_piece)
        self.forget()

    def forget(self) -> None:
        """Drop all states but the first: at the start, with no token before it."""
        self.states: list[tuple] = [((0, (), None),)]
        self.numbers: dict[tuple, int] = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, tuple]] = {}
        self.fits: dict[tuple[int, int], bool] = {}

    def split(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge made ``token``; a single byte, or a token that no merge makes, gives itself."""
        if token not in self.halves:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
                if rank == 1 << 60:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else (token, token)
        return self.halves[token]

    def follows(self, last: int | None, token: int) -> bool:
        """Whether ``token`` may stand after ``last`` (None: at the start).

        The merges inside both are undone from the latest back.  The two don't
        stand together if the tokens that met at their border at some time would
        have merged before the next of the undone merges.
        """
        if last is None:
            return len(self.tokens[token]) == 1 or self.split(token) != (token, token)
        key = (last, token)
        if key in self.fits:
            return self.fits[key]
        left, right, fit = last, token, self.follows(None, token)
        before = 1 << 60  # a merge across the border must have a lower rank than this to come first
        while fit:
            if self.ranks.get(self.tokens[left] + self.tokens[right], 1 << 60) < before:
                fit = False
                break
            inner_left = self.split(left)[1] if len(self.tokens[left]) > 1 else left
            inner_right = self.split(right)[0] if len(self.tokens[right]) > 1 else right
            if inner_left == left and inner_right == right:
                break
            # Of equal ranks the leftmost merges first, so a merge on the right also waits for equal ones.
            if inner_right == right or inner_left != left and left > right:
                before, left = left, inner_left
            else:
                before, right = right + 1, inner_right
        self.fits[key] = fit
        return fit

    def step(self, state: int, byte: int) -> tuple[int, tuple]:
        """The next state and the tokens that are final now.

        A state holds (tree node, tokens not yet final, last token) for each open place.
        """
        opened, reached = [], None
        for node, waiting, last in self.states[state]:
            node = self.nodes[node].get(byte)
            if node is None:
                continue
            if self.nodes[node]:
                opened.append((node, waiting, last))
            token = self.ends[node]
            if reached is None and token is not None and self.follows(last, token):
                reached = (0, (*waiting, token), token)
        opened.append(reached)
        # The earliest open place often waits for nothing; then no token is final.
        final = os.path.commonprefix([waiting for _, waiting, _ in opened]) if opened[0][1] else ()
        after = tuple((node, waiting[len(final):], last) for node, waiting, last in opened) if final else tuple(opened)
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        return self.numbers[after], tuple(final)

    def finish(self, state: int, byte: int) -> tuple:
        """The tokens still waiting in a state when ``byte`` is the last one; no state after it is built."""
        for node, waiting, last in self.states[state]:
            token = self.ends[self.nodes[node].get(byte, 0)]
            if token is not None and self.follows(last, token):
                return (*waiting, token)
        return ()

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode()
        if data in self.ranks:
            return [self.ranks[data]]
        if len(self.steps) >= TRANSITIONS:
            self.forget()
        steps, state, out = self.steps, 0, []
        for byte in data[:-1]:
            key = state << 8 | byte
            if key not in steps:
                steps[key] = self.step(state, byte)
            state, final = steps[key]
            if final:
                out += final
        return out + list(self.finish(state, data[-1])) if data else out

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        parts = (b"".join(map(self.pieces.__getitem__, split_text(part))) for part in sections(text))
        return np.frombuffer(b"".join(parts), np.int32)


PATTERN = regex.compile(SPLIT)


def latin_pattern() -> re.Pattern:
    """The same split for texts of the first 256 characters, with their classes written out; it is twice as fast."""
    first = list(map(chr, range(256)))
    spaces, letters, numbers = ("".join(re.escape(c) for c in first if regex.match(kind, c)) for kind in (r"\s", r"\p{L}", r"\p{N}"))
    return re.compile(SPLIT.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{numbers}]").replace(r"\p{L}", f"[{letters}]")
                      .replace(r"\p{N}", f"[{numbers}]").replace(r"\S", f"[^{spaces}]").replace(r"\s", f"[{spaces}]"))


LATIN_PATTERN = latin_pattern()
BEFORE_SPACE = regex.compile(r"\S(?=\s)")


def sections(text: str, size: int = 1 << 18) -> Iterator[str]:
    """A text in sections of at least ``size`` characters, so that the pieces of a long one are never held at once.

    A section ends between a character and white space, where a piece always ends.
    """
    start = 0
    while len(text) - start > size and (border := BEFORE_SPACE.search(text, start + size)):
        yield text[start:border.end()]
        start = border.end()
    yield text[start:]


def split_text(text: str) -> list[str]:
    """The pieces of a text that are encoded on their own."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return PATTERN.findall(text)
    return LATIN_PATTERN.findall(text)


_loaded: dict[str, Transducer] = {}
_vocabularies: dict[str, np.ndarray] = {}


def transducer(name: str) -> Transducer:
    """The worker's transducer for a rank file that Spark has sent to it."""
    if name not in _loaded:
        with open(SparkFiles.get(name), "rb") as f:
            _loaded[name] = Transducer(parse_ranks(f.read()))
    return _loaded[name]


def vocabulary(name: str) -> np.ndarray:
    """The bytes of each token by its id, from a rank file that Spark has sent."""
    if name not in _vocabularies:
        with open(SparkFiles.get(name), "rb") as f:
            _vocabularies[name] = token_table(parse_ranks(f.read()))
    return _vocabularies[name]


def token_table(ranks: dict[bytes, int]) -> np.ndarray:
    """The bytes of each token by its id; None where there is no such token."""
    table = np.full(max(ranks.values(), default=-1) + 1, None, object)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def share_ranks(spark: SparkSession, path: str) -> str:
    """Send a rank file to all executors; returns the name under which they find it."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def decode(ids: np.ndarray, tokens: np.ndarray, chunk: int = 65_536) -> str:
    """Text of a stream of ids, taken in chunks.

    The UTF-8 decoder keeps the state of a character that a chunk's end cuts;
    bytes that are no UTF-8 become U+FFFD.
    """
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    parts = [utf8.decode(b"".join(tokens[ids[i:i + chunk]].tolist())) for i in range(0, len(ids), chunk)]
    return "".join(parts) + utf8.decode(b"", final=True)


def list_column(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """Arrow lists, one per array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.empty(0, np.int32)]), kind))


def with_column(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    """``batch`` with ``column`` at its end, in place of any of that name."""
    kept = [i for i, c in enumerate(batch.schema.names) if c != name]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), column],
                                      [*(batch.schema.names[i] for i in kept), name])


def extended(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in df.schema if f.name != name), T.StructField(name, kind)])


def encode_texts(df: DataFrame, ranks_path: str, *, text_col: str = "text", ids_col: str = "ids",
                 decoded_col: str | None = None, release: bool = False) -> DataFrame:
    """``df`` with the token ids of each whole text; null and empty texts have none.

    Rows are independent: order, repeats and other columns stay as they are.
    With ``decoded_col``, the ids are decoded again into that column, by the
    worker that has them, which saves a second worker per task.  Workers keep
    the encoder's tables for their next task, or ``release`` them as a task ends,
    for jobs that go on with other work in the same session.
    """
    name = share_ranks(df.sparkSession, ranks_path)
    schema = extended(df, ids_col, T.ArrayType(T.IntegerType()))
    if decoded_col:
        schema = T.StructType([f for f in schema if f.name != decoded_col]).add(decoded_col, T.StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = transducer(name)
        for batch in batches:
            for part in small_batches(batch, text_col):
                ids = [coder.encode(text or "") for text in part.column(text_col).to_pylist()]
                part = with_column(part, ids_col, list_column(ids, pa.int32()))
                if decoded_col:
                    texts = pa.array([decode(x, vocabulary(name)) for x in ids], pa.string())
                    part = with_column(part, decoded_col, texts)
                yield part
        if release:
            _loaded.pop(name, None)
            del coder
            gc.collect()  # the tables refer to each other

    return df.mapInArrow(run, schema)


def small_batches(batch: pa.RecordBatch, text_col: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, so that long texts don't pile up."""
    step = max(1, int(batch.num_rows * size / max(1, batch.column(text_col).nbytes)))
    for i in range(0, batch.num_rows, step):
        yield batch.slice(i, step)


def decode_ids(df: DataFrame, ranks_path: str, *, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``df`` with the text of each list of ids; null lists give an empty text."""
    name = share_ranks(df.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(name)
        for batch in batches:
            for part in small_batches(batch, ids_col):
                lists = part.column(ids_col)
                texts = [decode(np.asarray(x.values) if x.is_valid else np.empty(0, np.int32), tokens) for x in lists]
                yield with_column(part, text_col, pa.array(texts, pa.string()))

    return df.mapInArrow(run, extended(df, text_col, T.StringType()))


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, default_ranks(), decoded_col="text").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))
