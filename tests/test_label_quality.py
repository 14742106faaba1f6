"""Auditing labels, comparing classes, filing by confidence, and splitting without copies across the splits."""

import math
import random
from collections import Counter

import pytest

from helpers import rows_of
from lexitally.functions.text import decode_utf8
from lexitally.operators.components import connected_components
from lexitally.operators.similarity import similar_classes
from lexitally.plans.model import fit
from lexitally.plans.resplit import copy_groups, resplit
from lexitally.plans.triage import least_margin, triage


def retrained(docs, left_out):
    """Score of a document under each class of a model trained on all the others."""
    others = [d for i, d in enumerate(docs) if i != left_out]
    vocabulary = {t for _, text in others for t in text.split()}
    scores = {}
    for label in {c for c, _ in others}:
        counts = Counter(t for c, text in others if c == label for t in text.split())
        if counts:
            score = math.log10(sum(c == label for c, _ in others) / len(others))
            for term in docs[left_out][1].split():
                score += math.log10((counts[term] + 1) / (counts.total() + len(vocabulary)))
            scores[label] = score
    return scores


def test_similarity_of_classes(spark):
    # Made-up documents: "Sea" and "sea" are one topic under two names.
    docs = [("sea", "wave salt wave"), ("Sea", "wave wave salt salt"), ("hill", "rock rock tree"), ("void", "12")]
    df = spark.createDataFrame(docs, "label string, text string")
    got = {r.label: r for r in similar_classes(df).collect()}
    assert got.keys() == {"sea", "Sea", "hill"}
    assert (got["sea"].closest, got["Sea"].closest, got["sea"].docs, got["Sea"].tokens) == ("Sea", "sea", 1, 4)
    assert got["sea"].similarity == pytest.approx(got["Sea"].similarity)
    # Equal classes differ from the whole in nothing.
    same = df.where("label = 'sea'").unionByName(df.where("label = 'sea'").selectExpr("'lake' label", "text"))
    assert rows_of(similar_classes(same)) == [("lake", 1, 3, "sea", 0.0), ("sea", 1, 3, "lake", 0.0)]
    assert rows_of(similar_classes(df.where("label = 'hill'"))) == [("hill", 1, 3, None, None)]
    assert similar_classes(df.where("false")).count() == 0


def test_the_limit_is_the_smallest_margin_that_keeps_enough_right(spark):
    draw = random.Random(7)
    rows = [(round(draw.random() * 5, 2), draw.random() < 0.997) for _ in range(3000)]
    rows += [(round(draw.random(), 2), draw.random() < 0.8) for _ in range(500)]
    df = spark.createDataFrame(rows, "margin double, right boolean").repartition(5)
    for percent in (90, 99, 100):
        fits = []
        for m in {m for m, _ in rows}:
            above = [ok for n, ok in rows if n >= m]
            if 100 * sum(above) >= percent * len(above):
                fits.append(m)
        assert least_margin(df, percent) == (min(fits) if fits else None)
    assert least_margin(df.withColumn("right", df.margin < 0)) is None
    assert least_margin(df.where("false")) is None


def test_filing_and_review(spark, scratch):
    # Made-up messages.
    model = fit(spark.createDataFrame([("fruit", "pear plum pear"), ("tool", "saw nail saw")], "label string, text string"))
    docs = [(1, "fruit", "pear pear"), (2, "tool", "saw saw"), (3, "fruit", "nail"), (4, "unknown", "pear pear pear pear"),
            (5, None, "pear pear pear"), (6, None, None), (7, None, "saw")]
    df = spark.createDataFrame(docs, "doc_id bigint, label string, text string")
    for _ in range(2):  # a second run replaces both tables
        got = {r.doc_id: (r.predicted, r.automatic) for r in triage(model, df, scratch).collect()}
        assert got == {5: ("fruit", True), 6: ("fruit", False), 7: ("tool", False)}
        assert [r.doc_id for r in spark.read.parquet(f"{scratch}/filed").collect()] == [5]
        assert sorted(r.doc_id for r in spark.read.parquet(f"{scratch}/review").collect()) == [6, 7]
    one_class = fit(spark.createDataFrame([("fruit", "pear")], "label string, text string"))
    assert {(r.margin, r.automatic) for r in triage(one_class, df, scratch).collect()} == {(None, False)}


def tree_docs(spark, rows):
    df = spark.createDataFrame(rows, "split string, doc_id string, body string")
    content = df.body.cast("binary")
    return df.selectExpr("*", "split_part(doc_id, '/', 1) label", "split_part(doc_id, '/', 2) file_name").withColumns(
        {"content": content, "text": decode_utf8(content)}
    ).selectExpr("*", "cast(octet_length(content) as bigint) length")


def test_copies_stay_together_through_chains(spark, scratch):
    # a/1 is in both splits with two bodies, which link b/2 to c/3; empty files are no copies of each other.
    rows = [("train", "a/1", "x"), ("test", "a/1", "y"), ("test", "b/2", "x"), ("train", "c/3", "y"), ("train", "d/4", ""), ("test", "e/5", "")]
    rows += [("train", f"f/{i}", f"text {i // 3}") for i in range(120)]
    docs = tree_docs(spark, rows)
    groups = {r.doc_id: (r.group_id, r.group_size) for r in copy_groups(docs).collect()}
    assert groups["a/1"] == groups["b/2"] == groups["c/3"] == ("a/1", 4)
    assert (groups["d/4"], groups["e/5"]) == (("d/4", 1), ("e/5", 1))
    assert Counter(size for name, (_, size) in groups.items() if name.startswith("f")) == {3: 120}
    resplit(docs.limit(3), scratch)
    new = resplit(docs, scratch).collect()
    assert sorted((r.split, r.doc_id, r.content.decode()) for r in new) == sorted(rows)
    sides = {side: [r for r in new if r.new_split == side] for side in ("train", "test")}
    assert 0 < len(sides["test"]) < len(sides["train"])
    for value in (lambda r: r.doc_id, lambda r: r.content or r.doc_id):
        assert not {value(r) for r in sides["train"]} & {value(r) for r in sides["test"]}


def test_components_of_names(spark):
    links = spark.createDataFrame([("b", "a"), ("b", "c"), ("d", "c"), ("x", "x"), ("z", "y"), ("z", "y")], "u string, v string")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "y": "y", "z": "y"}
