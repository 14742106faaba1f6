"""Plan checks, and scores compared with a direct pure-Python computation on random corpora."""

import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import rows_of
from lexitally.functions.text import STOP_WORDS, Tokenizer
from lexitally.operators import counts as C
from lexitally.operators import scoring as S
from lexitally.plans import catalog
from lexitally.plans import jobs as J
from lexitally.plans.model import fit


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_has_no_python_and_broadcasts_the_model(spark, data_root):
    folder = str(data_root / "sf0.001")
    model = catalog.stored_model(spark, folder)
    preds = J.classify(model, catalog.test_docs(spark, folder))
    plan = plan_text(preds)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan
    assert "SortAggregate" not in plan


def test_counts_scan_prunes_columns(spark, data_root):
    folder = str(data_root / "sf0.001")
    plan = plan_text(catalog.class_doc_counts(spark, folder))
    assert "ReadSchema: struct<path:string>" in plan


@pytest.fixture()
def no_broadcast(spark, monkeypatch):
    """Models count as too large to broadcast, and Spark broadcasts nothing by itself."""
    monkeypatch.setattr(S, "BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_large_model_is_joined_by_term_and_scores_the_same(spark, data_root, request):
    folder = str(data_root / "sf0.001")
    small = {(r.doc_id, r.label): r.score for r in catalog.class_scores(spark, folder).collect()}
    folds = rows_of(catalog.cross_validation(spark, folder))
    predicted = {r.doc_id: r.predicted for r in catalog.predict(spark, folder).collect()}
    request.getfixturevalue("no_broadcast")
    scores = catalog.class_scores(spark, folder)
    plan = plan_text(scores)
    assert "ShuffledHashJoin [term" in plan and "BroadcastHashJoin" not in plan
    large = {(r.doc_id, r.label): r.score for r in scores.collect()}
    assert large == pytest.approx(small)
    assert rows_of(catalog.cross_validation(spark, folder)) == folds
    assert {r.doc_id: r.predicted for r in catalog.predict(spark, folder).collect()} == predicted


@pytest.mark.parametrize("large", [False, True])
def test_tokens_of_any_form_score_as_terms(spark, large, request):
    if large:
        request.getfixturevalue("no_broadcast")
    train = spark.createDataFrame([("x", "#5 #5 #5 #7"), ("y", "#7 #7")], "label string, text string")
    docs = spark.createDataFrame([("d", "#5 #7 #9"), ("e", None)], "doc_id string, text string")
    model = fit(train, Tokenizer(pattern="#[0-9]+"))
    got = {(r.doc_id, r.label): r.score for r in S.class_scores(model, docs).collect()}
    half = math.log10(1 / 2)
    assert got == pytest.approx({
        ("d", "x"): half + math.log10(3 / 4 * 1 / 4 * 1 / 4),
        ("d", "y"): half + math.log10(1 / 2 * 2 / 2 * 1 / 2),
        ("e", "x"): half,
        ("e", "y"): half,
    })


def test_priors_and_likelihoods_sum_to_one(spark, data_root):
    folder = str(data_root / "sf0.001")
    model = catalog.trained_model(spark, folder)
    assert C.class_priors(model.doc_counts).agg(F.sum("prior")).first()[0] == pytest.approx(1.0)
    sums = S.term_likelihoods(model.term_counts, model.token_totals).groupBy("label").agg(F.sum("likelihood").alias("s"))
    assert all(r.s == pytest.approx(1.0) for r in sums.collect())


STOP = set(STOP_WORDS)


def direct_scores(train, test):
    """The model's definition, computed directly per token in Python."""
    def toks(text):
        return [t for t in re.findall(r"[/a-zA-Z]+", text or "") if t not in STOP]

    docs = Counter(label for label, _ in train)
    terms = {}
    for label, text in train:
        terms.setdefault(label, Counter()).update(toks(text))
    total = sum(docs.values())
    out = {}
    for doc_id, text in test:
        for c in docs:
            t_c = sum(terms.get(c, Counter()).values())
            s = math.log10(docs[c] / total)
            for t in toks(text):
                s += math.log10(max(terms[c][t], 1) / t_c)
            out[(doc_id, c)] = s
    return out


# Made-up words, including stop words, case variants, slashes, digits and accents.
WORDS = st.sampled_from(["apple", "Apple", "pear", "the", "The", "an", "AND", "1/2", "x/y", "42", "café", "saw", "nail", "e-mail"])
TEXT = st.lists(WORDS, max_size=12).map(" ".join)


@settings(max_examples=12, deadline=None)
@given(
    train=st.lists(st.tuples(st.sampled_from(["a", "b", "c d", "R@D"]), TEXT), min_size=1, max_size=8),
    test=st.lists(TEXT, min_size=1, max_size=5),
)
def test_scores_match_direct_formula(spark, train, test):
    train = [(label, text + " pear") for label, text in train]  # every class has a token
    test_rows = [(str(i), t) for i, t in enumerate(test)]
    model = fit(spark.createDataFrame(train, "label string, text string"))
    got = {(r.doc_id, r.label): r.score for r in S.class_scores(model, spark.createDataFrame(test_rows, "doc_id string, text string")).collect()}
    want = direct_scores(train, test_rows)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
