import numpy as np
from pyspark.sql import functions as F

from lexitally.llm.co_training import metadata_row, teach, train


def test_views_teach_each_other():
    """Few labelled rows show only half of each view's signs; the others are learnt from the other view."""
    rng = np.random.default_rng(1)
    n = 2000
    truth = rng.integers(0, 2, n)
    sign = lambda low: truth + 2 * rng.integers(low, 4, n)
    a, b = sign(0), sign(0)
    labels = np.full(n, -1)
    first = np.flatnonzero((a < 4) | (b < 4))[:60]
    labels[first] = truth[first]
    labels[(a >= 4) & (labels >= 0)] = -1
    views = [[(np.array([x]), np.array([1.0])) for x in v] for v in (a, b)]
    right = lambda models: np.mean([m.probabilities(r).argmax() == t for m, rows in zip(models, views) for r, t in zip(rows, truth)])
    assert right(teach(views, labels, [8, 8], 3)) > right(teach(views, labels, [8, 8], 0)) + 0.05


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").withColumn("good", F.lit("x"))
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good"))
    model = train(docs, labels.where("doc_id % 5 != 0"))
    tested = docs.drop("good").where("doc_id % 5 = 0").join(labels, "doc_id").select("good", model.column()["both"].alias("p")).toPandas()
    kept = tested.p >= 0.5
    assert kept[tested.good].mean() > 0.97 and kept[~tested.good].mean() < 0.35


def test_odd_rows_and_missing_labels(odd_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2 == 0).alias("good"))
    got = odd_docs.select(train(odd_docs, labels).column().alias("p")).toPandas().p
    assert all(0 <= p["both"] <= 1 for p in got)
    contradicted = labels.union(labels.select("doc_id", (~F.col("good")).alias("good")))
    assert train(odd_docs, contradicted).text is None  # none is good, so there is nothing to tell apart
    none = train(odd_docs, labels.where("false"))
    assert odd_docs.select(none.column()["both"].alias("p")).where("p is null").count() == odd_docs.count()
    assert train(odd_docs.where("false"), labels).text is None
    assert len(metadata_row(None, None, None)[0])
