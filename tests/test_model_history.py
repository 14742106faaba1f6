"""Models over time: promoting a better one, replaying earlier days, and telling terms."""

import math

import pytest
from lexitally.operators.information import informative_terms
from lexitally.plans.backtest import backtest
from lexitally.plans.model import fit


def model(spark, *docs):
    return fit(spark.createDataFrame(list(docs), "label string, text string"))


def test_each_day_is_judged_by_earlier_days_only(spark):
    rows = [
        (1, "a", "x x x"), (1, "b", "12"), (2, "b", "y y"), (2, "a", "x"), (3, "b", "y y"), (3, "a", "x"), (5, "a", ""), (5, None, "x"),
    ]
    docs = spark.createDataFrame([(d, str(i), c, t) for i, (d, c, t) in enumerate(rows)], "d int, doc_id string, label string, text string")
    docs = docs.selectExpr("date_add(date'2026-01-01', d) day", "doc_id", "label", "text")
    # On day 2 class b has no tokens yet and is left out; its document still counts.
    assert [tuple(r)[1:] for r in backtest(docs).orderBy("day").collect()] == [(2, 2, 1, 0.5), (4, 2, 2, 1.0), (6, 1, 1, 1.0)]
    assert backtest(docs.where("false")).count() == 0
    only_numbers = docs.withColumns({"text": docs.doc_id})
    assert [tuple(r)[1:] for r in backtest(only_numbers).orderBy("day").collect()] == [(2, 2, 0, 0.0), (4, 2, 0, 0.0), (6, 1, 0, 0.0)]


def test_information_of_terms(spark):
    docs = spark.createDataFrame(
        [("a", "sure all all"), ("a", "sure all"), ("b", "all some"), ("b", "all"), ("b", "all the")], "label string, text string"
    )
    found = {r.term: (r.docs, r.classes, r.information) for r in informative_terms(docs).collect()}
    p = 2 / 5
    assert found["sure"] == (2, 1, pytest.approx(-p * math.log2(p) - (1 - p) * math.log2(1 - p)))
    assert found["all"] == (5, 2, 0.0)
    assert found.keys() == {"sure", "all", "some"}
