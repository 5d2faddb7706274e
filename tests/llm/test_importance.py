"""Importance resampling against direct counting of words."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.conftest import data_dir
from vendlens.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets_of(text, longest=1):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(g.encode()) % importance.BUCKETS for g in grams]


def expected(docs, target, longest=1, least=20, percent=10):
    """{doc_id: (n_features, weight, score, rank)}, counted one by one."""
    have = {i: buckets_of(t, longest) for i, t in docs}
    source, wanted = Counter(b for x in have.values() for b in x), Counter(b for t in target for b in buckets_of(t, longest))
    all_s, all_t = sum(source.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (all_s + 10000) / ((source[b] + 1) * (all_t + 10000))))

    rows = {}
    for i, x in have.items():
        weight = sum(map(gain, x)) // len(x) if x else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(x), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i in rows if rows[i][0] >= least), key=lambda i: (-rows[i][2], i))
    ranks = {i: r + 1 for r, i in enumerate(able[:len(able) * percent // 100])}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_documents_are_weighed_and_drawn_as_counted_directly(spark, scale):
    folder = data_dir(scale)
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("text").collect()]
    got = importance.resampled_documents(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(docs, target)
    assert len(got) == len(docs)


def test_longer_ngrams_null_texts_and_clashing_columns(spark):
    rows = [(1, "a B a b", 0), (2, None, 0), (3, "", 0), (4, "a b é", 0), (4, "a b é", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, weight int")
    target = spark.createDataFrame([("b é",), (None,)], "body string")
    weighed = importance.weigh(df, target, target_text_col="body", longest=2)
    assert weighed.columns == ["doc_id", "text", "n_features", "weight"]
    source = Counter(b for r in rows for b in buckets_of(r[1], 2))
    gains = importance.bucket_gains(source, Counter(buckets_of("b é", 2)))
    assert sorted((r.doc_id, r.n_features, r.weight) for r in weighed.collect()) == sorted(
        (i, len(x), int(sum(gains[x]) // len(x)) if x else 0) for i, x in ((r[0], buckets_of(r[1], 2)) for r in rows))


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw(importance.weigh(none, none)).count() == 0


def test_equal_hashes_are_told_apart_by_their_bytes():
    grams = np.array([b"a", b"b", b"a", b"c", b"b", b"a"], object)
    table = importance.GramTable(grams, 1000, hash_of=lambda gram: 7)
    assert table.count[table.slots].tolist() == [3, 2, 3, 1, 2, 3]
    assert table.bucket[table.slots].tolist() == [zlib.crc32(g) % 1000 for g in grams]


def test_a_draw_takes_the_highest_scores_and_leaves_short_texts_and_null_ids(spark):
    rows = [(i, 50 if i % 3 else 5, i % 7) for i in range(1, 101)] + [(None, 50, 10_000_000)]
    drawn = importance.draw(spark.createDataFrame(rows, "doc_id long, n_features long, weight long"), percent=50).collect()
    able = sorted((r for r in drawn if r.n_features >= 20 and r.doc_id), key=lambda r: (-r.score, r.doc_id))
    assert [r.doc_id for r in able[:len(able) // 2]] == [
        r.doc_id for r in sorted((r for r in drawn if r["rank"]), key=lambda r: r["rank"])]
