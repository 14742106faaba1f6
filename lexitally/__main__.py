"""Command line: jobs over folders of tables, and the whole program over directories of documents.

    python -m lexitally JOB FOLDER OUTPUT           # e.g. train_and_classify /data/wire /data/out/preds
    python -m lexitally classify_folders TRAIN TEST OUTPUT   # directories <class>/<file>
    python -m lexitally classify_tree ROOT OUTPUT   # the same for ROOT/train and ROOT/test
    python -m lexitally retrain_from_records CORPUS OUTPUT   # SequenceFiles in, SequenceFiles out
    python -m lexitally --list                      # all of them
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lexitally.plans import catalog
from lexitally.plans.jobs import classify_folders, retrain_from_records, train_and_classify
from lexitally.plans.workspace import checkpoint_root
from lexitally.sources.tree import scan_tree

#: Commands that read directories themselves: the function, what it is given, and what it does.
COMMANDS = {
    "classify_folders": (
        classify_folders,
        ("TRAIN", "TEST", "OUTPUT"),
        "Trains on one directory of class folders and classifies another; stores corpora, model and predictions.",
    ),
    "classify_tree": (
        lambda spark, root, out: train_and_classify(scan_tree(spark, root), out),
        ("ROOT", "OUTPUT"),
        "The same for the folders train and test of one directory.",
    ),
    "retrain_from_records": (
        retrain_from_records,
        ("CORPUS", "OUTPUT"),
        "Trains on a corpus packed as SequenceFiles and stores the model as SequenceFiles.",
    ),
}

INTERNAL = {"table", "listing", "documents", "train_docs", "test_docs", "trained_model", "stored_model", "feed"}


def jobs() -> dict:
    found = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or name in INTERNAL or fn.__module__ != catalog.__name__:
            continue
        found[name[: -len("_query")] if name.endswith("_query") else name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lexitally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("paths", nargs="*", help="what the job reads, then where it stores its output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, (_, paths, does) in COMMANDS.items():
            print(f"{name:30s} {does} ({' '.join(paths)})")
        for name, fn in sorted(table.items()):
            print(f"{name:30s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in COMMANDS and args.job not in table:
        parser.error("give a job from --list")
    wanted = COMMANDS[args.job][1] if args.job in COMMANDS else ("FOLDER", "OUTPUT")
    if len(args.paths) != len(wanted):
        parser.error(f"{args.job} takes {' '.join(wanted)}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lexitally-{args.job}").getOrCreate()
    checkpoint_root(spark)
    if args.job in COMMANDS:
        COMMANDS[args.job][0](spark, *args.paths)
        return 0
    folder, output = args.paths
    table[args.job](spark, folder).write.mode("overwrite").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
