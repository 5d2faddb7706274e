"""Decontamination against a direct search for every benchmark window."""

import hashlib
import random
import re

from tests.conftest import data_dir
from vendlens.llm.decontamination import benchmark_contamination, contamination, drop_contaminated

DOCS = "doc_id long, text string, item_id string, span string"


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, window=13):
    index = {}
    for item, text in items:
        w = words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            index.setdefault(tuple(w[i:i + size]), set()).add(item)
    sizes = {len(k) for k in index}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in index:
                    hit.update(range(i, i + size))
                    found |= index[tuple(w[i:i + size])]
        out[doc] = (len(w), len(hit), sorted(map(str, found)))
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in df.collect()}


def test_matches_direct_search_on_built_rows(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "Élan", "élan", "the", "x1"]

    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [(1, text(30)), (2, text(13)), (3, "one two three"), (4, None), (5, " ,. "), (10, "a " * 20), (7, "Rare")]
    docs = [(i, text(rng.randrange(60))) for i in range(40)]
    docs += [(100, None), (101, ""), (102, f"x {items[0][1]}! {items[1][1]}"), (103, "ONE, two-three; one two"),
             (104, "a " * 500), (105, items[0][1][:40]), (106, "rare"), (107, "é " * 30)]
    df = spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS)
    got = result(contamination(df, spark.createDataFrame(items, "item_id long, text string")))
    assert got == expected(docs, items)


def test_repeated_rows_and_empty_tables(spark):
    item = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, item, "", ""), (1, item, "", ""), (None, item, "", ""), (2, "w1 w2", "", "")], DOCS)
    assert sorted((r.doc_id or 0, r.n_hit) for r in contamination(docs, items).collect()) == [(0, 20), (1, 20), (2, 0)]
    assert contamination(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in contamination(docs, items.limit(0)).collect()} == {0}
    clean = drop_contaminated(docs, items)
    assert clean.columns == docs.columns and [r.doc_id for r in clean.collect()] == [2]


def test_matches_direct_search_on_tables(spark):
    source = data_dir("sf0.01")
    docs = [tuple(r) for r in spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{source}/benchmark.parquet").select("item_id", "text").collect()]
    want = {d: (n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest())
            for d, (n, hit, ids) in expected(docs, items).items()}
    rows = benchmark_contamination(spark, source).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in rows} == want
    assert any(r.contaminated for r in rows) and not all(r.contaminated for r in rows)
