"""What keeps jobs over very many documents small: how rows meet the model, and where folders are listed."""

import datetime as dt
import math
import re

import pytest

from helpers import rows_of
from lexitally.functions.text import Tokenizer
from lexitally.operators import scoring as S
from lexitally.operators.neardup import near_duplicate_pairs
from lexitally.plans import catalog
from lexitally.plans.backtest import backtest
from lexitally.plans.model import fit
from lexitally.sources import tree
from lexitally.sources.files import write_files

CLASSES = 70


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def model(spark):
    """More classes than one row of weights holds; class i has its own word i + 2 times, and one that all share."""
    words = ["w" + "a" * i for i in range(CLASSES)]
    rows = [(f"c{i:02d}", " ".join([w] * (i + 2) + ["all"])) for i, w in enumerate(words)]
    return fit(spark.createDataFrame(rows, "label string, text string"), materialize=True)


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([("d", "w waa waa new"), ("e", ""), ("f", None)], "doc_id string, text string")


def check_scores(scores):
    got = {(r.doc_id, r.label): r.score for r in scores.collect()}
    want = {}
    for i in range(CLASSES):
        prior, total = math.log10(1 / CLASSES), math.log10(i + 3)
        known = {0: math.log10(2), 2: 2 * math.log10(4)}.get(i, 0)
        want |= {("d", f"c{i:02d}"): prior - 4 * total + known, ("e", f"c{i:02d}"): prior, ("f", f"c{i:02d}"): prior}
    assert got == pytest.approx(want)


def test_the_sums_of_a_document_travel_together(model, docs):
    scores = S.class_scores(model, docs)
    assert not re.search(r"hashpartitioning\(doc_id#\d+L?, label", plan_text(scores))
    check_scores(scores)


def test_a_backtest_broadcasts_the_models_of_some_days_at_a_time(spark, monkeypatch):
    rows = [(dt.date(2024, 5, d), f"{d}{c}", c, f"{c} {c} w{'v' * d}") for d in range(1, 7) for c in "xyz"]
    docs = spark.createDataFrame(rows, "day date, doc_id string, label string, text string")
    want = [(dt.date(2024, 5, d), 3 * (d - 1), 3, 3, 1.0) for d in range(2, 7)]
    assert rows_of(backtest(docs)) == want
    sizes, fits = [], S.fits_broadcast
    monkeypatch.setattr(S, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(S, "fits_broadcast", lambda df: sizes.append(fits(df)) or sizes[-1])
    assert rows_of(backtest(docs)) == want
    assert len(sizes) > 2 and sizes[0]


def test_likelihoods_are_worked_out_once_a_term(model, docs):
    found = S.token_likelihoods(model, docs)
    plan = plan_text(found)
    assert "inline(" in plan and plan.index("inline(") < plan.index("HashJoin")
    assert found.count() == 3 * CLASSES and found.where("seen").count() == 2


def test_no_file_index_on_the_driver(spark, scratch):
    names = ["a/1.txt", "a/b c/2.txt", "a/.3", "_a/4.txt", "_a=b/5.txt", "6._COPYING_", "7"]
    write_files(spark.createDataFrame([(n, n.encode()) for n in names], "name string, content binary"), f"{scratch}/t")
    found = tree.scan_tree(spark, f"{scratch}/t")
    assert found.inputFiles() == []
    root = f"file:{scratch}/t/"
    kept = ["7", "_a=b/5.txt", "a/1.txt", "a/b c/2.txt"]
    assert rows_of(found.select("path", "length", "content")) == [(root + n, len(n), n.encode()) for n in kept]


def test_a_large_row_group_is_dealt_to_many_tasks(spark, scratch, monkeypatch):
    rows = [(f"file:/t/train/c/{i}.txt", f"{i} made up {i * i}".encode()) for i in range(4000)]
    spark.createDataFrame(rows, "path string, content binary").coalesce(1).write.parquet(f"{scratch}/corpus_files.parquet")
    monkeypatch.setattr(catalog, "TASK_ROWS", 500, raising=False)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = catalog.listing(spark, scratch).select("path")
        held = [n for n in found.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect() if n]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(held) == 4000 and max(held) < 1000


def test_terms_are_counted_where_the_test_document_lies(spark, scratch):
    rows = [(f"file:/t/{split}/c/{i}.txt", f"x y{'y' * i} x".encode()) for split in ("train", "test") for i in range(3)]
    files = spark.createDataFrame(rows, "path string, content binary")
    files = files.selectExpr("path", "timestamp '2024-05-01' AS modification_time", "octet_length(content) + 0L AS length", "content")
    files.coalesce(1).write.parquet(f"{scratch}/corpus_files.parquet")
    found = S.doc_term_frequencies(catalog.test_docs(spark, scratch), ["doc_id"], Tokenizer())
    assert not re.search(r"hashpartitioning\(doc_id#\d+, term", plan_text(found))
    assert rows_of(found) == sorted([(f"c/{i}.txt", t, n) for i in range(3) for t, n in (("x", 2), ("y" * (i + 1), 1))], key=repr)


def test_the_best_classes_are_those_of_all_scores(model, docs):
    every = S.class_scores(model, docs)
    for best in (1, 2):
        few = S.class_scores(model, docs, best=best)
        assert few.count() <= 3 * 3 * best  # three documents, and three rows of weights for 70 classes
        assert rows_of(S.predict(few)) == rows_of(S.predict(every))
    assert rows_of(S.top_two(few)) == rows_of(S.top_two(every))


def test_near_duplicates_fetch_only_the_term_sets_of_likely_pairs(spark, monkeypatch):
    words = [f"w{a}{b}" for a in "abcdefghij" for b in "abcdefghij"]
    texts = [" ".join(words), " ".join(words[:95]), " ".join(words), " ".join(w + "x" for w in words), " ".join(words[:50])]
    docs = spark.createDataFrame([("train", str(i), t) for i, t in enumerate(texts)], "split string, doc_id string, text string")
    kept, checkpoint = [], type(docs).checkpoint
    monkeypatch.setattr(type(docs), "checkpoint", lambda df, *args, **named: kept.append(df.columns) or checkpoint(df, *args, **named))
    found = near_duplicate_pairs(docs)
    assert kept and not any("s" in columns for columns in kept)
    assert rows_of(found) == [("train/0", "train/1", 0.95), ("train/0", "train/2", 1.0), ("train/1", "train/2", 0.95)]
