"""Reports on the stored model's age and on packed records without their repeats."""

import hashlib
import re
from collections import Counter

import pytest

from lexitally.functions.text import STOP_WORDS
from lexitally.plans import catalog


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repeated_records_are_classified_once(spark, data_root, name):
    folder = str(data_root / name)
    packed = spark.read.parquet(f"{folder}/packed_corpus.parquet").collect()
    want = Counter((r.record_key, hashlib.sha256(r.body).hexdigest()) for r in packed)
    got = catalog.classify_packed_corpus_by_key(spark, folder).collect()
    assert {(r.record_key, r.content_sha256): r.records for r in got} == want and len(got) == len(want)
    every = {(r.doc_id, r.predicted, round(r.score, 6)) for r in catalog.classify_packed_corpus(spark, folder).collect()}
    assert {("/".join(r.record_key.rsplit("@", 1)), r.predicted, round(r.score, 6)) for r in got} == every


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_unseen_tokens_per_day(spark, data_root, name):
    folder = str(data_root / name)
    known = {r.record_key.rsplit("@", 1)[1] for r in spark.read.parquet(f"{folder}/model_term_counts.parquet").collect()}
    want = {}
    for r in catalog.documents(spark, folder).selectExpr("date(modification_time) day", "label", "text").collect():
        tokens = [t for t in re.findall("[/a-zA-Z]+", r.text) if t not in STOP_WORDS]
        row = want.setdefault((r.day, r.label), [0, 0, 0])
        row[0] += 1
        row[1] += len(tokens)
        row[2] += sum(t not in known for t in tokens)
    got = {(r.day, r.label): r for r in catalog.term_drift_by_day(spark, folder).collect()}
    assert {k: [r.docs, r.tokens, r.unseen] for k, r in got.items()} == want
    assert all(r.unseen_share == (r.unseen / r.tokens if r.tokens else None) for r in got.values())
