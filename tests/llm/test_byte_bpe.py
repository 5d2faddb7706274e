"""Encoding against the tiktoken library, round trips and section counts."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from tests.conftest import data_dir
from vendlens.llm.byte_bpe import (
    LATIN_PATTERN, PATTERN, SPLIT, Transducer, decode, decode_ids, default_ranks, encode_texts, encoded_documents, parse_ranks,
    sections, split_text, token_table)
from vendlens.llm.token_counts import count_by_section


@pytest.fixture(scope="module")
def ranks():
    with open(default_ranks(), "rb") as f:
        return parse_ranks(f.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def texts():
    rng = random.Random(2)
    parts = ["a", "b", "  ", " ", "é", "日本", "\n", "the", "ing", "12", "🙂", "'s", "́", "zz", "---", "<|endoftext|>", "\x00"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(1500)] + [" " * 300, "x" * 3000]


def test_ids_equal_the_library_and_decode_to_the_text(ranks, library):
    coder, tokens = Transducer(ranks), token_table(ranks)
    for text in texts():
        ids = coder.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert decode(ids, tokens, chunk=3) == text


def test_cut_characters_decode_to_replacements(ranks):
    single = np.array([ranks[b"\xc3"], ranks[b"a"]])
    assert decode(single, token_table(ranks)) == "�a"


def test_latin_texts_split_as_all_others_do():
    characters = list(map(chr, range(256)))
    for text in (a + b + c for a in characters for b in characters for c in " a1'\n\x1c.\xa0é"):
        assert LATIN_PATTERN.findall(text) == PATTERN.findall(text)


def test_operators_keep_rows_and_columns(spark, library):
    rows = [(1, None, "x"), (2, "", "y"), (3, "héllo wörld", "z"), (3, "héllo wörld", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = encode_texts(df, default_ranks())
    got = decode_ids(coded, default_ranks()).collect()
    assert [(r.doc_id, r.text) for r in got] == [r[:2] for r in rows]
    assert [r.ids for r in got] == [library.encode_ordinary(r[1] or "") for r in rows]
    assert [r.decoded for r in got] == [r[1] or "" for r in rows]
    assert encode_texts(df.limit(0), default_ranks()).count() == 0


def test_tokens_belong_to_the_section_of_their_first_byte(spark, library):
    rows = [(["hel", "lo wor", "ld"],), (["é", None, "", "日本 x"],), ([],), (None,)]
    df = spark.createDataFrame(rows, "sections array<string>")
    for (sections,), got in zip(rows, count_by_section(df, default_ranks()).collect()):
        sections = [s or "" for s in sections or []]
        starts, at = [], 0
        for token in library.encode_ordinary("".join(sections)):
            starts.append(at)
            at += len(library.decode_single_token_bytes(token))
        ends = np.cumsum([0, *(len(s.encode()) for s in sections)])
        assert got.counts == [sum(a <= s < b for s in starts) for a, b in zip(ends, ends[1:])]


def test_encoded_documents_equal_the_library(spark, library):
    source = data_dir("odd")
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r)[1:] for r in encoded_documents(spark, source).collect()}
    for doc_id, text in docs:
        ids = library.encode_ordinary(text or "")
        digests = (hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text or ""))
        assert got[doc_id] == (len(ids), *digests)


def test_sections_of_long_texts_split_like_the_whole():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("ab1. \n\t 　'sé漢\x1c\x85") for _ in range(rng.randrange(40)))
        parts = list(sections(text, rng.randrange(1, 9)))
        assert "".join(parts) == text
        assert [piece for part in parts for piece in split_text(part)] == PATTERN.findall(text)


def test_released_tables_are_built_again(spark):
    docs = spark.createDataFrame([(i, f"text {i} of a few words") for i in range(20)], "doc_id long, text string").repartition(4)
    kept, released = (encode_texts(docs, default_ranks(), release=r).select("doc_id", "ids") for r in (False, True))
    want = sorted(map(tuple, kept.collect()))
    assert sorted(map(tuple, released.collect())) == want == sorted(map(tuple, released.collect()))
