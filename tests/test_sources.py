"""Document trees, packed records and key/value record round trips."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from lexitally.plans import jobs as J
from lexitally.plans.model import fit, parse_records
from lexitally.sources import records as R
from lexitally.sources import tree


def make_tree(root):
    files = {
        "train/x/1.txt": b"one\r\ntwo",
        "train/x/empty.txt": b"",
        "train/y z/1.txt": b"b\xffc",
        "train/x/_h.txt": b"hidden",
        "train/x/.h": b"hidden",
        "train/x/sub/n.txt": b"too deep",
        "train/stray.txt": b"stray",
        "test/x/2.txt": b"one three",
    }
    for rel, body in files.items():
        p = os.path.join(root, rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as f:
            f.write(body)
    os.makedirs(os.path.join(root, "train", "none"), exist_ok=True)


def test_directory_tree_documents(spark, scratch):
    root = os.path.join(scratch, "tree")
    make_tree(root)
    listing = tree.scan_tree(spark, root)
    docs = tree.documents(listing, tree.infer_root(listing))
    got = {(r.split, r.doc_id): (r.label, bytes(r.content), r.text) for r in docs.collect()}
    assert got == {
        ("train", "x/1.txt"): ("x", b"one\r\ntwo", "one\r\ntwo"),
        ("train", "x/empty.txt"): ("x", b"", ""),
        ("train", "y z/1.txt"): ("y z", b"b\xffc", "b�c"),
        ("test", "x/2.txt"): ("x", b"one three", "one three"),
    }
    counts = rows_of(fit(docs.where("split = 'train'")).doc_counts)
    assert counts == [("x", 2), ("y z", 1)]


def test_empty_files_with_odd_names_are_found_once(spark, scratch):
    folder = os.path.join(scratch, "tree", "train", "a+b %41")
    os.makedirs(folder)
    names = ["1+1.txt", "50%25.txt", "sp ace.txt", "é.txt", "full.txt"]
    for name in names:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"word" if name == "full.txt" else b"")
    found = tree.scan_tree(spark, os.path.join(scratch, "tree")).collect()
    assert sorted(r.path.rsplit("/", 1)[1] for r in found) == sorted(names)
    assert {r.path.rsplit("/", 1)[0] for r in found} == {f"file:{folder}"}
    assert all(r.modification_time is not None and r.length == len(r.content) for r in found)


def test_command_classifies_a_directory(spark, scratch):
    from lexitally.__main__ import main

    root = os.path.join(scratch, "tree")
    make_tree(root)
    for _ in range(2):  # the second run replaces the first one's output
        assert main(["classify_tree", root, f"{scratch}/out"]) == 0
        assert rows_of(spark.read.parquet(f"{scratch}/out/predictions").select("doc_id", "actual")) == [("x/2.txt", "x")]


def test_compacting_twice_replaces_output(spark, scratch):
    root = os.path.join(scratch, "tree")
    make_tree(root)
    docs = tree.documents(tree.scan_tree(spark, root))
    out = os.path.join(scratch, "packed")
    J.compact_corpus(docs, out)
    paths = J.compact_corpus(docs, out)
    train = J.read_corpus(spark, paths["train"])
    assert train.count() == 3
    assert {r.split for r in train.select("split").collect()} == {"train"}
    assert J.read_corpus(spark, paths["test"]).count() == 1


def listing_rows(spark, rows):
    return spark.createDataFrame(
        [(p, None, len(b), b) for p, b in rows], "path string, modification_time timestamp, length bigint, content binary"
    )


def test_quarantine_reasons(spark):
    base = "hdfs://nn.invalid/corpora/wire"
    listing = listing_rows(
        spark,
        [
            (f"{base}/train/A/1.txt", b"good words"),
            (f"{base}/train/A/_1.txt", b"good"),
            (f"{base}/train/A/arch/2.txt", b"good"),
            (f"{base}/notes.txt", b"good"),
            (f"{base}/test/R@D/3.txt", b""),
            (f"{base}/test/B/4.txt", b"\xff 42"),
            (f"{base}/test/B/5.txt", b"the 42"),
        ],
    )
    got = {r.path.rsplit("/wire/", 1)[1]: r.reasons for r in tree.quarantine(listing, base).collect()}
    assert got == {
        "train/A/_1.txt": ["hidden"],
        "train/A/arch/2.txt": ["wrong_depth"],
        "notes.txt": ["outside_split", "wrong_depth"],
        "test/R@D/3.txt": ["empty", "label_unstorable"],
        "test/B/4.txt": ["invalid_utf8"],
        "test/B/5.txt": ["no_tokens"],
    }


def test_root_inference(spark):
    base = "hdfs://nn.invalid/corpora/wire"
    both = listing_rows(spark, [(f"{base}/train/A/1.txt", b"a"), (f"{base}/test/B/2.txt", b"b")])
    only_train = listing_rows(spark, [(f"{base}/train/A/1.txt", b"a"), (f"{base}/train/A/2.txt", b"b")])
    assert tree.infer_root(both) == base
    assert tree.infer_root(only_train) == base


def test_corpus_records_split_at_last_at(spark):
    recs = spark.createDataFrame([("R@D@7.txt", b"x"), ("A@1.txt", b""), ("A@1.txt", b"")], "record_key string, body binary")
    got = rows_of(R.corpus_records(recs).select("doc_id", "label", "file_name", "text"))
    assert got == [("A/1.txt", "A", "1.txt", ""), ("A/1.txt", "A", "1.txt", ""), ("R@D/7.txt", "R@D", "7.txt", "x")]
    bad = spark.createDataFrame([("nokey", b"x")], "record_key string, body binary")
    with pytest.raises(Exception, match="without"):
        R.corpus_records(bad).collect()


@pytest.mark.parametrize("fmt", ["parquet", "sequencefile"])
def test_record_round_trip(spark, scratch, fmt):
    train = spark.createDataFrame([("fruit", "apple apple pear"), ("tool", "saw")], "label string, text string")
    m = fit(train)
    d, t, k = R.model_records(m.doc_counts, m.term_counts, m.token_totals)
    for name, df, kind in (("d", d.repartition(2), "text"), ("t", t.repartition(2), "int"), ("k", k, "int")):
        R.write_records(df, f"{scratch}/{name}", kind, fmt)
        if fmt == "parquet":
            R.write_records(df, f"{scratch}/{name}", kind, fmt)
        else:
            with pytest.raises(FileExistsError):
                R.write_records(df, f"{scratch}/{name}", kind, fmt)
    back = [R.read_records(spark, f"{scratch}/{n}", kind, fmt) for n, kind in (("d", "text"), ("t", "int"), ("k", "int"))]
    docs, terms, tokens = parse_records(*back)
    assert rows_of(docs) == rows_of(m.doc_counts)
    assert rows_of(terms) == rows_of(m.term_counts)
    assert rows_of(tokens) == rows_of(m.token_totals)


def test_records_reject_unstorable_labels_and_wide_counts(spark):
    counts = spark.createDataFrame([("a@b", "x", 1)], "label string, term string, n bigint")
    with pytest.raises(Exception, match="a@b"):
        R.check_storable(counts, count_cols=("n",)).collect()
    wide = spark.createDataFrame([("ok", "x", 2**31)], "label string, term string, n bigint")
    with pytest.raises(Exception, match="32 bits"):
        R.check_storable(wide, count_cols=("n",)).collect()
    assert wide.agg(F.sum("n")).collect()[0][0] == 2**31


def test_prediction_records_round_trip(spark):
    preds = spark.createDataFrame(
        [("fruit/13.txt", "fruit", "13.txt", "tool", -1.806179973983887)],
        "doc_id string, actual string, file_name string, predicted string, score double",
    )
    back = R.parse_prediction_records(R.prediction_records(preds)).collect()[0]
    assert (back.actual, back.file_name, back.predicted, back.score) == ("fruit", "13.txt", "tool", -1.806179973983887)


def test_scores_print_as_plain_decimals(spark):
    vals = [-1.806179973983887, -12345678.901234, 0.0, -390.5416795056311, -1023502.5873]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    texts = [r.t for r in df.select(R.decimal_text(F.col("x")).alias("t")).collect()]
    assert texts == ["-1.806179973983887", "-12345678.901234", "0", "-390.5416795056311", "-1023502.5873"]
    assert [float(t) for t in texts] == vals
