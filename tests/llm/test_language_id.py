import numpy as np
from pyspark.sql import functions as F

from lexitally.llm import ftrl, ngrams
from lexitally.llm.language_id import train


def test_counts_cover_long_texts(monkeypatch):
    text = "abc é 🎉 " * 700
    whole = ngrams.counts(text)
    monkeypatch.setattr(ngrams, "BLOCK", 97)
    assert (ngrams.counts(text) == whole).all()
    assert whole.sum() == sum(len(text) + 2 - n + 1 for n in (1, 2, 3))


def test_document_frequencies_cover_all_rows(spark):
    texts = ["aa", "ab", None, "aa"]
    idf = ngrams.inverse_document_frequencies(spark.createDataFrame([(t,) for t in texts], "t string").repartition(3))
    n = sum(ngrams.counts(t or "") > 0 for t in texts)
    assert np.allclose(idf, np.log(5 / (1 + n)) + 1)


def test_the_learner_is_sparse_and_calibrated():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 600)
    # The class shows in one of three buckets for nine rows of ten; twenty others are noise.
    seen = np.where(rng.random(600) < 0.9, labels, rng.integers(0, 3, 600))
    rows = [(np.array([s, 3 + rng.integers(20)]), np.array([1.0, 0.3])) for s in seen]
    model = ftrl.calibrate(ftrl.train(rows[:400], labels[:400], 3, 50, l1=1.0), rows[400:], labels[400:])
    p = np.array([model.probabilities(r) for r in rows[400:]])
    right = p.argmax(1) == labels[400:]
    assert right.mean() > 0.85 and abs(p.max(1).mean() - right.mean()) < 0.06
    assert (model.weights[3:] == 0).mean() > 0.8


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("score", F.lit("x"))
    model = train(docs.where("doc_id % 4 != 0"), per_language=100)
    tested = docs.where("doc_id % 4 = 0").select("lang", model.column("text").alias("p")).toPandas()
    assert (tested.lang == tested.p.map(lambda p: p["language"])).mean() > 0.97


def test_copies_are_sampled_once(spark, monkeypatch):
    learnt, learn = [], ftrl.train
    monkeypatch.setattr(ftrl, "train", lambda rows, labels, *rest: learnt.extend(labels) or learn(rows, labels, *rest))
    # Made-up texts: five with 400 copies each in one language, eight single ones in the other.
    rows = [(f"mira tolo {i % 5}", "aa") for i in range(2000)] + [(f"weke sunu {i}", "bb") for i in range(8)]
    train(spark.createDataFrame(rows, "text string, lang string"), per_language=10)
    assert len(learnt) == 11 and set(learnt) == {0, 1}  # two of the thirteen are held back


def test_odd_rows_and_no_rows(odd_docs):
    model = train(odd_docs)
    got = odd_docs.select(model.column("text").alias("p")).toPandas().p
    assert [p["language"] for p in got][:5] == ["und"] * 4 + ["en"]
    assert all(0 <= p["score"] <= 1 for p in got)
    assert train(odd_docs.where("false")).predict("words") == ("und", 0.0)
    assert train(odd_docs.selectExpr("text", "cast(null as string) lang")).predict("words") == ("und", 0.0)
