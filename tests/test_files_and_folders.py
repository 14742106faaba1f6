"""Real files and directories: exported trees, class folders anywhere, and record files that replace each other."""

import os

import pytest

from helpers import rows_of
from lexitally.__main__ import main
from lexitally.plans import catalog, jobs
from lexitally.sources import records as R
from lexitally.sources import tree
from lexitally.sources.files import empty_files, qualified, write_files


def put(spark, root, files):
    write_files(spark.createDataFrame(list(files.items()), "name string, content binary"), root)


def test_an_exported_tree_reads_back_the_same(spark, data_root):
    folder = str(data_root / "sf0.001")
    columns = ["split", "doc_id", "label", "file_name", "content", "text"]
    assert rows_of(catalog.corpus_scan(spark, folder)) == rows_of(catalog.documents(spark, folder).select(*columns))


def test_many_empty_files_are_looked_up_in_tasks(spark, scratch):
    root = f"{scratch}/tree"
    put(spark, root, {f"train/c{i % 7}/{i} é+%41.txt": b"" if i % 3 else None for i in range(600)} | {"train/c/full.txt": b"word"})
    found = tree.scan_tree(spark, root)
    assert found.where("length = 0 and content = X'' and modification_time > '2001-01-01'").count() == 600
    assert found.count() == found.select("path").distinct().count() == 601
    paths = found.select("path").repartition(3)
    assert empty_files(paths).rdd.getNumPartitions() == 3 and empty_files(paths).count() == 600


def test_class_folders_lie_anywhere(spark, scratch):
    train, test, out = f"{scratch}/test/old [a-b]{{1}}", f"{scratch}/train*", f"{scratch}/out"
    put(spark, train, {"A/1.txt": b"p p q", "A/2.txt": b"", "R@D/1.txt": b"r s", "stray.txt": b"z", "A/_x": b"z", "A/b/1.txt": b"z"})
    put(spark, test, {"A/9.txt": b"p", "new/1.txt": b"r r"})
    put(spark, f"{scratch}/train-other", {"A/7.txt": b"z"})  # would match the pattern of the test folder's name
    assert main(["classify_folders", train, test, out]) == 0
    assert rows_of(jobs.class_report(spark, out)) == [("A", 2, 3, 1, 1), ("R@D", 1, 2, 0, 1), ("new", 0, 0, 1, 0)]
    nothing = f"{scratch}/nothing"
    os.makedirs(nothing)
    assert main(["classify_folders", test, nothing, out]) == 0
    assert rows_of(jobs.class_report(spark, out)) == [("A", 1, 1, 0, 0), ("new", 1, 2, 0, 0)]


def test_commands_need_all_paths(capsys):
    with pytest.raises(SystemExit):
        main(["classify_folders", "a", "b"])
    assert "TRAIN TEST OUTPUT" in capsys.readouterr().err


def packed(spark, path, rows):
    R.write_records(spark.createDataFrame(rows, "record_key string, body binary").repartition(3), path, "corpus", "sequencefile")


def test_a_wide_count_leaves_the_current_version(spark, scratch):
    wide = spark.createDataFrame([("A", "t", 1 << 31)], "label string, term string, n bigint")
    with pytest.raises(Exception, match="32 bits"):
        R.check_all(R.check_storable(wide, count_cols=("n",), any_label=True))


def test_whole_paths(spark, scratch):
    assert qualified(spark, f"{scratch}/a b%") == f"file:{scratch}/a b%"
