"""Small hand-checked inputs for tokenising, counting, scoring and prediction."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from lexitally.functions.text import Tokenizer
from lexitally.operators import counts as C
from lexitally.operators import scoring as S
from lexitally.plans import jobs as J
from lexitally.plans.model import NaiveBayesModel, fit

TOKEN_CASES = [
    ("The THE the An an In in On on And AND AS As", ["THE", "An", "In", "On", "And", "AS"]),
    ("1/8 5.9tax/loan and/or", ["/", "tax/loan", "and/or"]),
    ("u.s. don't e-mail", ["u", "s", "don", "t", "e", "mail"]),
    ("http://x.org/a b@c.com", ["http", "//x", "org/a", "b", "c", "com"]),
    ("café Größe", ["caf", "Gr", "e"]),
    ("go\r\ngo\tgo", ["go", "go", "go"]),
    ("0-0 42", []),
    ("", []),
    (None, []),
]


def test_kept_tokens(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "i int, text string")
    got = dict(df.select("i", Tokenizer().kept(F.col("text")).alias("k")).collect())
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want


TRAIN = [(1, "fruit", "apple apple pear"), (2, "fruit", "the apple and plum"), (3, "fruit", "pear 1/2 apple"), (4, "tool", "saw saw nail apple")]
TEST = [
    (11, "fruit", "apple apple pear", -1.329059, -2.408240, "fruit"),
    (12, "tool", "saw nail", -1.931119, -1.505150, "tool"),
    (13, "fruit", "kiwi kiwi", -1.931119, -1.806180, "tool"),
    (14, "fruit", "the 42", -0.124939, -0.602060, "fruit"),
    (15, "fruit", "plum plum", -1.931119, -1.806180, "tool"),
    (16, "tool", "Saw", -1.028029, -1.204120, "fruit"),
    (17, "fruit", None, -0.124939, -0.602060, "fruit"),
]


@pytest.fixture(scope="module")
def model(spark):
    train = spark.createDataFrame(TRAIN, "doc_id bigint, label string, text string")
    return fit(train)


@pytest.fixture(scope="module")
def test_docs(spark):
    rows = [(str(d), a, t) for d, a, t, *_ in TEST]
    return spark.createDataFrame(rows, "doc_id string, actual string, text string")


def test_counts(model):
    assert rows_of(model.doc_counts) == [("fruit", 3), ("tool", 1)]
    assert rows_of(model.token_totals) == [("fruit", 8), ("tool", 4)]
    assert rows_of(model.term_counts) == sorted(
        [("fruit", "apple", 4), ("fruit", "pear", 2), ("fruit", "plum", 1), ("fruit", "/", 1),
         ("tool", "saw", 2), ("tool", "nail", 1), ("tool", "apple", 1)], key=repr)
    assert C.vocabulary(model.term_counts).count() == 6
    assert rows_of(C.class_priors(model.doc_counts)) == [("fruit", 0.75), ("tool", 0.25)]


def test_scores_and_predictions(model, test_docs):
    scores = {(r.doc_id, r.label): r.score for r in S.class_scores(model, test_docs).collect()}
    preds = {r.doc_id: r.predicted for r in J.classify(model, test_docs, carry=("actual",)).collect()}
    for d, _, _, fruit, tool, winner in TEST:
        assert scores[(str(d), "fruit")] == pytest.approx(fruit, abs=1e-6)
        assert scores[(str(d), "tool")] == pytest.approx(tool, abs=1e-6)
        assert preds[str(d)] == winner
    assert scores[("11", "fruit")] == pytest.approx(math.log10(3 / 4 * 4 / 8 * 4 / 8 * 2 / 8))


def test_laplace_flips_unseen_rule(model, test_docs):
    scores = S.class_scores(model, test_docs, ["doc_id"], laplace_vocabulary=6)
    preds = {r.doc_id: r.predicted for r in S.predict(scores).collect()}
    assert preds["13"] == "fruit" and preds["15"] == "fruit"


def test_token_likelihoods_sum_to_scores(model, test_docs):
    tl = S.token_likelihoods(model, test_docs)
    summed = tl.groupBy("doc_id", "label").agg(F.sum(F.col("tf") * F.col("log_likelihood")).alias("s"))
    priors = {r.label: math.log10(r.prior) for r in C.class_priors(model.doc_counts).collect()}
    scores = {(r.doc_id, r.label): r.score for r in S.class_scores(model, test_docs).collect()}
    for r in summed.collect():
        assert r.s + priors[r.label] == pytest.approx(scores[(r.doc_id, r.label)], abs=1e-9)
    assert tl.where("doc_id = '13' AND term = 'kiwi'").select("seen").distinct().collect()[0].seen is False


def test_tie_goes_to_smaller_label(spark):
    train = spark.createDataFrame([("x", "red blue"), ("y", "red green")], "label string, text string")
    docs = spark.createDataFrame([("t", "red")], "doc_id string, text string")
    scores = S.class_scores(fit(train), docs)
    assert {r.label: round(r.score, 6) for r in scores.collect()} == {"x": -0.60206, "y": -0.60206}
    assert S.predict(scores).collect()[0].predicted == "x"


def test_very_long_document_keeps_its_best_class(model, spark):
    docs = spark.createDataFrame([("long", "zz " * 1_700_000)], "doc_id string, text string")
    row = S.predict(S.class_scores(model, docs)).collect()[0]
    assert row.predicted == "tool" and row.score == pytest.approx(-1023502.5873, abs=1e-3)


def test_scores_do_not_depend_on_other_documents(model, spark):
    short = spark.createDataFrame([("s", "saw nail")], "doc_id string, text string")
    both = spark.createDataFrame([("l", "apple pear plum " * 500), ("s", "saw nail")], "doc_id string, text string")
    alone = rows_of(S.class_scores(model, short))
    together = rows_of(S.class_scores(model, both).where("doc_id = 's'"))
    assert alone == together


def test_class_without_tokens_fails(spark):
    train = spark.createDataFrame([("a", "apple"), ("empty", "the 42")], "label string, text string")
    docs = spark.createDataFrame([("t", "apple")], "doc_id string, text string")
    with pytest.raises(Exception, match="empty"):
        S.class_scores(fit(train), docs).collect()
    with pytest.raises(Exception, match="empty"):
        C.class_summary(fit(train).doc_counts, fit(train).term_counts).collect()


def test_no_training_rows_fails(spark):
    with pytest.raises(ValueError):
        fit(spark.createDataFrame([], "label string, text string"))


def test_null_labels_are_skipped_and_odd_labels_kept(spark):
    train = spark.createDataFrame([(None, "ghost"), ("a@b", "x y"), ("c", "z")], "label string, text string")
    m = fit(train)
    assert rows_of(m.doc_counts) == [("a@b", 1), ("c", 1)]


def test_label_absent_from_training_is_never_predicted(model, spark):
    docs = spark.createDataFrame([("n", "veg", "apple")], "doc_id string, actual string, text string")
    row = J.classify(model, docs, carry=("actual",)).collect()[0]
    assert row.actual == "veg" and row.predicted in ("fruit", "tool")


def test_saved_model_predicts_the_same(model, test_docs, scratch, spark):
    model.save(f"{scratch}/m")
    loaded = NaiveBayesModel.load(spark, f"{scratch}/m")
    assert rows_of(loaded.term_counts) == rows_of(model.term_counts)
    assert rows_of(J.classify(loaded, test_docs, carry=("actual",))) == rows_of(J.classify(model, test_docs, carry=("actual",)))


def test_results_do_not_depend_on_partitioning(model, test_docs, spark):
    a = rows_of(J.classify(model, test_docs, carry=("actual",)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        b = rows_of(J.classify(model, test_docs.repartition(7), carry=("actual",)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert a == b
