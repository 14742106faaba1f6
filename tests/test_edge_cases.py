"""Trees of unusual shape, late corrections, long numbers and records that can't be stored."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lexitally.operators.scoring import class_scores, score_margin
from lexitally.plans import catalog, jobs
from lexitally.plans.crossval import fold_of_name
from lexitally.plans.model import NaiveBayesModel
from lexitally.sources import tree

T0 = dt.datetime(2026, 2, 1)


def made_up_tree(spark, root, split):
    rows = [(f"{root}/{split}/{c}/{i}.txt", T0, 9, f"word{c} text".encode()) for c in "AB" for i in range(3)]
    return spark.createDataFrame(rows, tree.LISTING_SCHEMA)


def test_a_root_below_a_folder_named_like_a_split(spark):
    root = "hdfs://n/data/test/corpora/wire"
    both = made_up_tree(spark, root, "train").unionByName(made_up_tree(spark, root, "test"))
    assert tree.infer_root(both) == root
    assert tree.documents(both).count() == 12


@pytest.mark.parametrize("split", ["train", "test"])
def test_a_tree_with_one_split_is_packed(spark, scratch, split):
    docs = tree.documents(made_up_tree(spark, "hdfs://n/wire", split))
    paths = jobs.compact_corpus(docs, f"{scratch}/c")
    assert {s: jobs.read_corpus(spark, p).count() for s, p in paths.items()} == {"train": 0, "test": 0, split: 6}


def test_nothing_to_classify_gives_no_rows(spark, scratch):
    assert jobs.train_and_classify(made_up_tree(spark, "hdfs://n/wire", "train"), scratch).count() == 0


def test_a_class_without_tokens_leaves_the_earlier_model(spark, scratch):
    good = spark.createDataFrame([("A", "some words")], "label string, text string")
    jobs.train_and_store(good, f"{scratch}/m")
    with pytest.raises(ValueError, match="B"):
        jobs.train_and_store(good.union(spark.createDataFrame([("B", "12 34")], good.schema)), f"{scratch}/m")
    assert [r.label for r in NaiveBayesModel.load(spark, f"{scratch}/m").doc_counts.collect()] == ["A"]


def test_labels_with_an_at_sign_fail_by_default(spark, data_root):
    with pytest.raises(Exception, match="R@D"):
        catalog.sequencefile_write(spark, str(data_root / "sf0.001"))


def test_folds_use_all_digits(spark):
    names = ["12345678901.txt", "7.txt", "x.txt", "9" * 60 + ".txt"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(fold_of_name(F.col("n"), 7)).collect()] == [12345678901 % 7, 0, 0, int("9" * 60) % 7]


def test_margins_are_never_negative(spark):
    scores = spark.createDataFrame([(1, "a", -1.00000004), (1, "b", -1.0), (2, "a", -3.0)], "doc_id int, label string, score double")
    assert {r.doc_id: r.margin for r in score_margin(scores).collect()} == {1: 0.0, 2: None}


def test_terms_of_a_class_without_documents_do_not_score(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    model = NaiveBayesModel(
        table([("a", 1)], "label string, n_docs bigint"),
        table([("a", "w", 2), ("b", "w", 9)], "label string, term string, n bigint"),
        table([("a", 2), ("b", 9)], "label string, n_tokens bigint"),
    )
    assert [r.label for r in class_scores(model, table([(1, "w")], "doc_id int, text string")).collect()] == ["a"]
