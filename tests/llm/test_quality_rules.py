import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexitally.llm.quality_rules import binomial_tail, choose_cutoffs, judge, measure

from .conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_the_definitions(spark):
    sentence = "one two three four five six seven eight nine ten"
    texts = ODD_TEXTS[:-1] + [
        "again and " * 500, f"{sentence} x {sentence} y", f"{sentence}\n \n{sentence}\n#a|b\n#a|b", "# $ <b> [x] 🎉\x1c|  é",
        "a b c d e f g h a b c d e f g h", "a b c d e f g h", "w " * 9, "<&> \r\n<&> \r\n",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: tuple(r.measures)[:5] for r in measure(df).collect()}
    for i, text in enumerate(texts):
        assert got[i] == direct(text), text


def test_binomial_tail_is_exact(spark):
    cases = [(0, 50, 0.1), (2, 50, 0.1), (4, 200, 0.03), (10, 5000, 0.03), (149, 5000, 0.03), (0, 0, 0.03), (9, 10, 0.1)]
    for k, n, p in cases:
        got = spark.range(1).select(binomial_tail(F.lit(k).cast("bigint"), F.lit(n).cast("bigint"), p)).first()[0]
        want = 1.0 if k >= n * p else sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert got == pytest.approx(want, rel=1e-9)


def made_up(good_symbols, n, lang):
    """Labelled texts made up for the test: plain ones, and good ones that hold many symbols."""
    plain = " ".join(f"w{i}" for i in range(30))
    symbols = " ".join(f"w{i}###" for i in range(30))
    return [(lang, symbols if i < good_symbols else plain, 1) for i in range(n)] + [(lang, symbols, 0)] * 20


def test_cutoffs_respect_good_documents_of_each_stratum(spark):
    rows = made_up(0, 400, "a") + made_up(40, 400, "b") + made_up(0, 30, "c") + made_up(0, 400, None)
    df = measure(spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "doc_id int, lang string, text string, quality int, kept string"))
    cutoffs = choose_cutoffs(df, F.col("quality") == 1)
    assert {r.stratum: (r.step, r.n_rejected) for r in cutoffs.collect()} == {"a": (4, 0), None: (4, 0)}
    judged = judge(df, cutoffs).groupBy("lang", "quality").agg(F.avg(F.col("kept").cast("int")).alias("k")).collect()
    kept = {(r.lang, r.quality): r.k for r in judged}
    assert kept[("a", 0)] == kept[(None, 0)] == 0 and kept[("b", 0)] == kept[("c", 0)] == 1
    assert all(share == 1 for (_, quality), share in kept.items() if quality == 1)


def test_odd_and_empty_tables(odd_docs):
    measured = measure(odd_docs)
    none = choose_cutoffs(measured, F.lit(None).cast("boolean"))
    assert none.count() == 0
    assert judge(measured, none).count() == odd_docs.count()
    assert judge(measure(odd_docs.where("false")), none).count() == 0
