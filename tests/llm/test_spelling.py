import random
from collections import Counter

import pytest

from lexitally.llm.spelling import last_forms, near_words, spelling_variants, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def direct(occurrences, least_length=6, least_count=5, factor=5):
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= least_length and n >= least_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= factor * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def edited(rng, word, letters):
    i = rng.randrange(len(word) + 1)
    return rng.choice([word[:i] + rng.choice(letters) + word[i:], word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i + 1 :]])


@pytest.mark.parametrize("letters", ["ab", "abcdeéß"])
def test_every_pair_one_edit_apart_is_found(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(150)}
    words |= {w for w in (edited(rng, w, letters) for w in sorted(words)) if len(w) > 1}
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n bigint")
    got = [(r.word, r.near) for r in near_words(df).collect()]
    assert sorted(got) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_variants_equal_the_direct_version(spark):
    rng = random.Random(8)
    occurrences = ["letter"] * 700 + ["lettre"] * 100 + ["leter", "short"] * 50 + ["lettar", "lettér"] * 30 + ["letttar"] * 5 + [None, "", "seldom"]
    for _ in range(40):
        word = "".join(rng.choices("aeiou", k=7))
        occurrences += [word] * rng.randint(20, 60) + [edited(rng, word, "aeiou") for _ in range(3)] * rng.randint(1, 9)
    df = spark.createDataFrame([(w, 1, "x") for w in occurrences], "word string, n int, form string").repartition(5)
    assert {tuple(r) for r in spelling_variants(df).collect()} == direct(occurrences)
    chain = {r.word: r.root for r in spelling_variants(df).collect()}
    assert chain["letttar"] == chain["lettar"] == "letter"


def test_long_ways_to_the_last_form(spark):
    links = [(str(i), str(i + 1)) for i in range(40)]
    got = last_forms(spark.createDataFrame(links, "word string, form string")).collect()
    assert {tuple(r) for r in got} == {(str(i), "40") for i in range(40)}


def test_words_of_odd_documents(spark, odd_docs):
    got = Counter(r.word for r in words_of(odd_docs).collect())
    assert got["many"] == 3000 and got["a" * 5000] == 1 and got["plain"] == 2
    assert "stanbul" in got and not any(w != w.translate(str.maketrans("ABC", "abc")) for w in got)
    found = {r.word: r.n for r in spelling_variants(words_of(odd_docs), least_length=4).collect()}
    assert found == {"many": 3000, "words": 3002, "kind": 3000}
    assert spelling_variants(words_of(odd_docs.where("false"))).count() == 0
