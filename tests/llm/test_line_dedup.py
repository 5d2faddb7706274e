"""Line dedup against a search for every repeated run of lines."""

import random

from vendlens.llm.line_dedup import drop_repeated_lines


def expected(docs, min_words):
    """Lines of each text outside runs of at least ``min_words`` words that occur earlier."""
    seen, out = {}, {}
    table = {d: [(i, x.strip(" ")) for i, x in enumerate(t.split("\n")) if x.strip(" ")] for d, t in docs if t is not None}
    runs = []
    for d in sorted(table):
        for i in range(len(table[d])):
            for j in range(i, len(table[d])):
                run = tuple(x for _, x in table[d][i:j + 1])
                if sum(len(x.split()) for x in run) >= min_words:
                    runs.append((run, d, table[d][i][0], table[d][j][0]))
    for run, d, first, last in runs:
        seen.setdefault(run, (d, first, last))
    for d, t in docs:
        gone = set()
        for run, e, first, last in runs:
            a, b, c = seen[run]
            if e == d and (a, b) != (d, first):
                gone.update(range(max(first, c + 1) if a == d else first, last + 1))
        out[d] = None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone)
    return out


def test_matches_search_of_all_runs(spark):
    rng = random.Random(5)
    lines = [" ".join(f"w{rng.randrange(99)}" for _ in range(n)) for n in (1, 2, 3, 5, 8, 9, 12)] + ["", "  "]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(14)))) for i in range(30)]
    docs += [(40, None), (41, ""), (42, "\n\n"), (43, docs[0][1]), (44, "one line of five words\n" * 9)]
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, doc int, gone string")
    got = drop_repeated_lines(df, min_words=10)
    assert got.columns == [*df.columns, "n_deleted"]
    assert {r.doc_id: r.text for r in got.collect()} == expected(docs, 10)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (1, f"new\n{text}\nend"), (1, f"new\n{text}\nend"), (2, "short"), (2, "short")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in drop_repeated_lines(df).collect())
    assert got == [(0, text), (1, "new\nend"), (1, "new\nend"), (2, "short"), (2, "short")]
    assert drop_repeated_lines(df.limit(0)).count() == 0
