"""Held-out accuracy of the learned models, and their results for odd rows."""

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vendlens.llm import language_id, quality


def test_language_of_held_out_documents(spark):
    source = data_dir("sf0.1")
    truth = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang")
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))
    found = language_id.document_languages(spark, source).where("held_out").join(truth, "doc_id")
    assert found.agg(right).first()[0] > 0.98


def test_language_of_odd_rows(spark):
    known = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("die katze und der hund", "de")] * 3)]
    model = language_id.fit(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    rows = spark.createDataFrame([(1, None), (2, "12 -- 3"), (3, "the dogs"), (4, "hunde"), (4, "hunde")], "id int, text string")
    got = language_id.identify(rows, model).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "en", "de", "de"] and all(0 <= r.score <= 1 for r in got)
    nothing = language_id.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language_id.identify(rows, nothing).collect()} == {"und"}


def test_quality_of_held_out_documents(spark):
    source = data_dir("sf0.1")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    found = quality.document_quality(spark, source).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.97


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = quality.PassageClassifier.start()
    rows, starts, labels = rng.random((7, quality.FEATURES)), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.forward(rows, starts)[0]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    weights = model.encoder, model.tanh_gate, model.sigmoid_gate, model.attention, model.output
    for w, g in zip(weights, model.gradients(rows, starts, labels)):
        place = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[place] += 1e-5
        up = loss()
        w[place] -= 2e-5
        down = loss()
        w[place] += 1e-5
        assert abs((up - down) / 2e-5 - g[place]) < 1e-6


def test_quality_of_odd_rows(spark):
    model = quality.PassageClassifier.start()
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 5000)], "id int, text string")
    scores = [r.score for r in quality.score_texts(rows, model).collect()]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)


def test_columns_of_the_new_names_are_replaced(spark):
    rows = spark.createDataFrame([(1, "the cat", "old", "old")], "id int, text string, lang_pred string, score string")
    model = language_id.fit(spark.createDataFrame([(1, "the cat", "en")], "doc_id long, text string, lang string"))
    assert language_id.identify(rows, model).select("lang_pred").first()[0] == "en"
    scored = quality.score_texts(rows, quality.PassageClassifier.start())
    assert scored.columns == ["id", "lang_pred", "score"] and 0 <= scored.first().score <= 1
