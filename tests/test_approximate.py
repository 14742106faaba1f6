"""Approximate jobs checked against brute-force exact answers on the small tables."""

import itertools

import pytest
from pyspark.sql import functions as F

from lexitally.operators import counts as C
from lexitally.plans import catalog


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def test_vocabulary_size_estimates(spark, folder):
    exact = {r.label: r.c for r in C.class_term_counts(catalog.train_docs(spark, folder)).groupBy("label").agg(F.count("*").alias("c")).collect()}
    approx = {r.label: r.approx_terms for r in catalog.approx_vocabulary_size(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for label, n in exact.items():
        if n <= 1000:
            assert approx[label] == n
        else:
            assert abs(approx[label] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, folder):
    counts = C.class_term_counts(catalog.train_docs(spark, folder))
    exact = {(r.label, r.term): r.n for r in counts.collect()}
    totals = {r.label: r.n_tokens for r in C.class_token_totals(counts).collect()}
    got = {(r.label, r.term): r.approx_n for r in catalog.approx_top_terms(spark, folder).collect()}
    for (label, term), a in got.items():
        n = exact[(label, term)]
        assert n <= a <= n + 0.001 * totals[label]
        assert n >= 0.009 * totals[label]
    for (label, term), n in exact.items():
        if n >= 0.01 * totals[label]:
            assert (label, term) in got


def test_heavy_hitters_with_tiny_summaries(spark):
    from lexitally.operators.sketches import approx_top_terms

    # Made-up documents: one frequent term among many rare ones, spread over several tasks.
    rows = [("c", "hot " * 50 + " ".join(f"w{i:03d}x" for i in range(j, j + 40))) for j in range(0, 400, 40)]
    docs = spark.createDataFrame(rows, "label string, text string").repartition(3)
    got = {r.term: r.approx_n for r in approx_top_terms(docs, k=20, support=0.05).collect()}
    total = 500 + 400
    assert "hot" in got and 500 <= got["hot"] <= 500 + total / 21


def test_length_quantiles_are_actual_lengths_near_rank(spark, folder):
    from lexitally.functions.text import Tokenizer

    docs = catalog.documents(spark, folder)
    lengths = {}
    for r in docs.select("split", F.size(Tokenizer().kept(F.col("text"))).alias("n")).collect():
        lengths.setdefault(r.split, []).append(r.n)
    for r in catalog.approx_doc_length_quantiles(spark, folder).collect():
        xs = sorted(lengths[r.split])
        assert r.tokens in xs
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.tokens]
        target = r.q * len(xs)
        assert min(abs(k - target) for k in ranks) <= 0.01 * len(xs) + 1


def test_near_duplicates_against_all_pairs(spark, folder):
    from lexitally.operators.neardup import term_sets

    sets = {r.doc_key: set(r.s) for r in term_sets(catalog.documents(spark, folder)).collect()}
    got = {(r.doc_a, r.doc_b): r.jaccard for r in catalog.near_duplicate_pairs(spark, folder).collect()}
    high = set()
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            high.add((a, b))
        if (a, b) in got:
            assert got[(a, b)] == pytest.approx(j)
    assert all(j >= 0.8 for j in got.values())
    assert len(high & got.keys()) >= 0.95 * len(high)
