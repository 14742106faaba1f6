import os

import numpy as np
from tokenizers import Tokenizer

from lexitally.llm.packing import Index, Order, Windows, pack, token_ids

from .conftest import ODD_TEXTS

RANKS = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
LIBRARY = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def check(pieces, want, window):
    """Every id of every document lies in one piece, and sequences have no gaps."""
    for doc, ids in want.items():
        own = pieces[pieces.doc_id == doc].sort_values("start")
        assert np.concatenate([np.frombuffer(b, "<u4") for b in own.ids]).tolist() == ids
        assert own.start.tolist() == np.append(0, np.cumsum(own.length)[:-1]).tolist()
        assert set(own.doc_tokens) == {len(ids)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == np.append(0, np.cumsum(own.length)[:-1]).tolist()
        total = int(own.length.sum())
        assert total == window or (total < window and total.bit_count() == 1)


def test_documents_are_packed_whole(odd_docs):
    want = {i: [*LIBRARY.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(ODD_TEXTS)}
    check(pack(odd_docs.repartition(2), RANKS, window=64).toPandas(), want, 64)
    check(pack(odd_docs.coalesce(1), RANKS).toPandas(), want, 1024)


def test_neighbours_share_a_window(spark):
    # Two made-up subjects with words of their own, in turn.
    subjects = ["river boat fish water bank shore", "piano violin music concert choir song"]
    docs = [(i, subjects[i % 2] + f" {i}") for i in range(40)]
    pieces = pack(spark.createDataFrame(docs, "doc_id int, text string").coalesce(1), RANKS, window=40).toPandas()
    mixed = pieces.assign(subject=pieces.doc_id % 2).groupby("sequence_id").subject.nunique() > 1
    assert mixed.mean() < 0.25


def test_neighbours_stored_far_apart_share_a_window(spark):
    # Made-up texts: each has its words in common with one other only, 700 rows away.
    rng = np.random.default_rng(0)
    subjects = [" ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(6)) for _ in range(700)]
    docs = [(i, subjects[i % 700]) for i in range(1400)]
    pieces = pack(spark.createDataFrame(docs, "doc_id int, text string").coalesce(1), RANKS, window=64).toPandas()
    held = pieces.groupby("doc_id").sequence_id.agg(set)
    assert np.mean([bool(held[i] & held[i + 700]) for i in range(700)]) > 0.7


def test_equal_documents_are_dealt_evenly():
    order = Order.over(np.ones((1000, 64)), 4)
    key = order.key(np.ones(64))
    assert np.bincount([order.part(key, d, 10) for d in np.arange(1000) / 1000]).tolist() == [100] * 10


def test_ids_stay_in_spark_while_documents_are_dealt(odd_docs):
    plan = pack(odd_docs, RANKS)._jdf.queryExecution().executedPlan().toString()
    dealing = plan[plan.index("Exchange") :]  # what happens before the shuffle follows it in the plan
    assert dealing.count("ArrowEvalPython") == 1 and "MapInPandas" not in dealing and "MapInArrow" not in dealing


def test_scores_equal_the_formula():
    docs = [np.array([1, 1, 2, 0]), np.array([2, 3, 0]), np.array([4, 0])]
    idf = np.array([0.1, 1.0, 2.0, 3.0, 4.0])
    got = Index(docs, idf, 3.0).scores(0)
    for d, ids in enumerate(docs):
        tf = {t: (ids == t).sum() for t in (0, 1, 2)}
        norm = 1.2 * (0.25 + 0.75 * len(ids) / 3)
        assert np.isclose(got[d], sum(idf[t] * n * 2.2 / (n + norm) for t, n in tf.items()))


def test_the_last_window_is_cut_at_powers_of_two():
    windows = Windows(16, 0)
    windows.place("a", np.arange(5, dtype="<u4"))
    windows.place("b", np.arange(8, dtype="<u4"))
    windows.finish()
    sizes = {}
    for row in windows.rows:
        sizes[row[4]] = sizes.get(row[4], 0) + row[2]
    assert list(sizes.values()) == [8, 4, 1]


def test_no_documents(odd_docs):
    assert pack(odd_docs.where("false"), RANKS).count() == 0
    assert token_ids(None, RANKS).tolist() == [0]
