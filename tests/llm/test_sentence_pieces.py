"""SentencePiece encoding and decoding against the library itself."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import sentencepiece

from tests.conftest import data_dir
from vendlens.llm import sentence_pieces as pieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())


@pytest.fixture(scope="module")
def model():
    with open(pieces.default_model(), "rb") as f:
        return pieces.PieceModel(f.read())


def test_random_texts_equal_the_library(library, model):
    rng = random.Random(5)
    alphabet = [*" ▁ab.,<>0x41é中文😀\n\t\r\0​　", "   ", "the", " and", "</s>", "ing"]
    for _ in range(3000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(40)))
        ids = model.encode(text)
        assert ids.tolist() == library.encode(text, add_eos=True), text
        assert model.decode(ids) == library.decode(ids.tolist())


def test_unusual_ids_decode_as_the_library_does(library, model):
    for ids in ([], [2], [1, 2], [0], [0x41 + 3], [0xE4 + 3, 0xB8 + 3], [0xE4 + 3, 0xB8 + 3, 0xAD + 3, 264], [259, 264]):
        assert model.decode(np.array(ids, np.int32)) == library.decode(ids), ids


def test_a_model_with_pieces_across_markers_has_whole_texts_as_words():
    assert pieces.word_pattern(["▁", "a", "of▁the"]).findall("▁a▁of▁the\n") == ["▁a▁of▁the\n"]
    assert pieces.word_pattern(["▁", "a", "▁a", "ab"]).findall("▁▁ab▁a\nb▁") == ["▁▁ab", "▁a", "\n", "b", "▁"]


def test_a_long_word_is_merged_in_reasonable_time(library, model):
    text = "ab" * 50_000
    assert model.encode(text).tolist() == library.encode(text, add_eos=True)


def test_whole_tables_null_texts_and_clashing_columns(spark, library):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "a b", "z"), (2, "a b", "z")], "doc_id long, text string, ids string")
    coded = pieces.encode_texts(df, pieces.default_model())
    assert coded.columns == ["doc_id", "text", "ids"]
    assert sorted(r.ids for r in coded.collect()) == sorted([[2], [2], *[library.encode("a b", add_eos=True)] * 2])
    assert pieces.encode_texts(df.limit(0), pieces.default_model()).count() == 0
    back = pieces.decode_ids(coded, pieces.default_model(), text_col="text").collect()
    assert sorted(r.text for r in back) == ["", "", "a b", "a b"]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_documents_equal_the_library(spark, library, scale):
    got = {r.doc_id: tuple(r)[1:] for r in pieces.piece_encoded_documents(spark, data_dir(scale)).collect()}
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len({r.doc_id for r in docs})
    for doc_id, text in docs:
        ids = library.encode(text or "", add_eos=True)
        digests = (hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids)))
        assert got[doc_id] == (len(ids), *digests)
