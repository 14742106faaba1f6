import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from lexitally.llm import queries
from lexitally.llm.personal_data import KINDS, LABELS, Finder, Tokens, merged, spans_by_pattern, train
from lexitally.llm.skip_chain import Field, Graph


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def direct(text):
    """The patterns as they are stated, tried at every place."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (rule, fits) in enumerate(rules) for m in re.finditer(rule, text or "") if fits(m))


def test_patterns_equal_their_statement():
    rng = random.Random(1)
    pieces = ["@", ".", "-", "_", " ", "+", "(", ")", "a", "B", "é", "1", "25", "255", "0300", "4111111111111111", "a@b.c", "+1 (555) 555-0199", "x_"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert spans_by_pattern(text)[0] == direct(text), text


def test_long_runs_take_no_long_time():
    for text in ["a" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1" * 100_000, "." * 300_000 + "1"]:
        assert len(spans_by_pattern(text)[0]) < 60_000
        assert Tokens.of(text).starts is not None


def test_messages_give_exact_marginals_without_circles():
    rng = np.random.default_rng(2)
    field = Field(LABELS, rng.normal(size=(5, LABELS.count)), rng.normal(size=(LABELS.count,) * 2), 1.3)
    graph = Graph(np.array([[0, 1], [2, 3], [4, 0], [1, 2]]), np.array([[0, 1], [2, 3]]), np.array([[1, 3]]))
    scores, pairs = field.scores(graph), field.chain + LABELS.barred
    want = np.zeros_like(scores)
    for y in itertools.product(range(LABELS.count), repeat=4):
        weight = np.exp(scores[range(4), y].sum() + pairs[y[0], y[1]] + pairs[y[2], y[3]] + 1.3 * LABELS.alike[y[1], y[3]])
        want[range(4), y] += weight
    assert np.abs(field.marginals(graph, settled=1e-9) - want / want.sum(axis=1, keepdims=True)).max() < 1e-5


def test_a_clear_occurrence_settles_an_unclear_one():
    nodes = np.zeros((2, LABELS.count))
    nodes[0, 5], nodes[1, 0] = 6.0, 0.5  # the first token is surely a card, the second hardly anything
    lonely = Graph(np.array([[0], [1]]), np.zeros((0, 2), int), np.zeros((0, 2), int))
    linked = Graph(lonely.features, lonely.chain, np.array([[0, 1]]))
    field = Field(LABELS, nodes, np.zeros((LABELS.count,) * 2), 3.0)
    assert field.marginals(lonely).argmax(axis=1).tolist() == [5, 0]
    assert field.marginals(linked).argmax(axis=1)[1] in (5, 6)


def number(rng, size):
    body = "4" + "".join(rng.choices("0123456789", k=size - 2))
    return next(body + d for d in "0123456789" if luhn(body + d))


def test_data_that_run_into_each_other_are_found(spark):
    # Made-up numbers and addresses.
    rng = random.Random(4)
    phone = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    texts = []
    for k in range(300):
        wrong = str(int(number(rng, 16)) // 10 * 10 + 7)
        texts.append(f"words {k % 9}.{k % 5} and call {phone()} or pay {number(rng, 16)} then {rng.randint(1, 99999)} of {'' if luhn(wrong) else wrong} to a{k}@mail.example.com from 10.0.{k % 256}.7 on")
    card, call = number(rng, 16), phone()
    texts += [f"see {call} {card} there", f"{card} {card} twice, and {call}.", f"order 12345 {card[:-1]}{(int(card[-1]) + 1) % 10} stays"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    finder = train(df)
    found = {r.doc_id: {(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.f} for r in df.select("doc_id", finder.column().alias("f")).collect()}
    assert found[300] == {("phone", call), ("card", card)}
    assert found[301] == {("card", card), ("phone", call)}
    assert found[302] == set()
    for k in range(300):
        assert found[k] == {(KINDS[kind], texts[k][s:e]) for s, kind, e in direct(texts[k])}


def test_sure_spans_stay_and_are_not_overlapped():
    sure = [(5, 2, 20, True), (7, 1, 9, True), (30, 0, 40, True)]
    more = [(0, 3, 5), (8, 2, 10), (19, 3, 22), (20, 3, 30), (39, 0, 50)]
    assert merged(sure, more) == sorted(sure + [(0, 3, 5, False), (20, 3, 30, False)])


def test_odd_documents(spark, odd_docs):
    finder = train(odd_docs)
    assert finder.field is None  # nothing to learn from
    assert [r[0] for r in odd_docs.select(finder.column()).collect()] == [[]] * odd_docs.count()
    assert train(odd_docs.where("false")).field is None
    assert Finder(None).find([None, "", "a@b.c"])[2] == [{"kind": "email", "start": 0, "end": 5, "by_pattern": True}]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_the_job_keeps_what_the_patterns_find(spark, data_root, name):
    folder = str(data_root / name)
    docs = sorted(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()), key=repr)
    got = sorted(queries.personal_data_spans(spark, folder).collect(), key=repr)
    want = []
    for doc_id, text in docs:
        spans = direct(text)
        digest = hashlib.sha256(",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans).encode()).hexdigest()
        want.append((doc_id, *(sum(k == kind for _, k, _ in spans) for kind in range(4)), digest))
    assert sorted(tuple(r)[:6] for r in got) == sorted(want)
    for r in got:
        spans = [s.split(":") for s in r.spans.split(",") if s]
        assert len(spans) >= r.n_email + r.n_ip + r.n_card + r.n_phone
        assert spans == sorted(spans, key=lambda s: (int(s[1]), KINDS.index(s[0])))
