"""The Jaccard join against a comparison of every two documents."""

import random

from tests.conftest import data_dir
from vendlens.llm import jaccard_join
from vendlens.llm.jaccard_join import document_classes, drop_near_duplicates, near_duplicates, shingle_hashes


def shingles(text):
    words = (text or "").encode().lower().split()
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def expected(docs):
    sets = {d: shingles(t) for d, t in docs}
    component = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    return {d: (len(sets[d]), component[d]) for d in sets}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_matches_comparison_of_all_pairs(spark):
    rng = random.Random(9)
    passage = " ".join(f"common{i}" for i in range(60))
    docs, texts = [], []
    for _ in range(12):
        text = " ".join(f"w{rng.randrange(5000)}" for _ in range(rng.choice([4, 20, 100, 300])))
        texts += [text, *(edited(rng, text, rng.choice([0, 1, 2, 4, 8])) for _ in range(8))]
    texts += [f"{passage} {' '.join(f'x{rng.randrange(5000)}' for _ in range(n))}" for n in (0, 3, 10, 20, 40, 90) * 4]
    texts += [None, "", "  \n", "one", "ONE", "É one", "é one", "a b c d", "a b c d e", texts[0].upper()]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    df = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, digest string, doc int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df).collect()}
    assert got == expected(docs)


def test_one_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text), (1, text), (1, text), (2, "other"), (4, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_duplicates(df).collect()) == [1, 1, 2, 4]
    assert near_duplicates(df.limit(0)).count() == 0


def test_rows_that_share_an_id_keep_their_own_links(spark):
    """An id with two texts doesn't join the classes of both."""
    one, two = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(1, one), (2, one + " end"), (5, two), (5, one), (7, two + " end"), (None, "x y z"), (None, "x y z"), (8, "x y z")]
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 8), (0, 8), (1, 1), (2, 1), (5, 1), (5, 5), (7, 5), (8, 8)]


def test_parts_of_a_long_text_have_the_shingles_of_the_whole(monkeypatch):
    text = " ".join(f"w{i % 700}" for i in range(3000))
    whole = shingle_hashes(text)
    monkeypatch.setattr(jaccard_join, "PART_WORDS", 7)
    assert shingle_hashes(text).tolist() == whole.tolist()


def test_documents_of_the_tables_match_comparison_of_all_pairs(spark):
    source = data_dir("odd")
    docs = [tuple(r) for r in spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").distinct().collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in document_classes(spark, source).collect()}
    assert got == expected(docs)


def test_a_batch_may_be_settled_in_slices(spark, monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(10)]
    docs = list(enumerate([*texts, *(edited(rng, text, edits) for edits in (0, 1, 3) for text in texts), None, "one"]))
    monkeypatch.setattr(jaccard_join, "SETTLED_BYTES", 2000)
    df = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df).collect()} == expected(docs)
