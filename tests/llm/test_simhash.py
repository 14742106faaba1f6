import random

import xxhash

from lexitally.operators.components import connected_components
from lexitally.llm.simhash import fingerprint_of, linked_fingerprints, near_duplicates


def direct_components(nodes, linked):
    """Smallest reachable node of each node, by comparing all pairs."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def direct_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_bitwise_formula():
    for text in [None, "", "One", "a B c", "a b c d e f g", "É é x y z", "w " * 50 + "\x1cq"]:
        assert fingerprint_of(text) == direct_fingerprint(text)


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(5)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 40])):  # a dense group, larger than those compared at once
            flipped = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
            prints.add(centre ^ flipped)
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    want = direct_components(prints, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3)
    df = spark.createDataFrame([(p,) for p in prints], "fp bigint")
    got = {r.node: r.root for r in connected_components(linked_fingerprints(df)).collect()}
    assert {p: got.get(p, p) for p in prints} == want


def test_components_of_long_chains_and_no_edges(spark):
    chain = [(i, i + 1) for i in range(60)] + [(200, 100), (100, 100), (200, 100)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "u bigint, v bigint")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 200: 100}
    assert connected_components(spark.createDataFrame([], "u bigint, v bigint")).count() == 0


def test_odd_documents(odd_docs):
    found = near_duplicates(odd_docs)
    got = {r.doc_id: r.component_id for r in found.collect()}
    assert len(got) == odd_docs.count() and found.columns == ["doc_id", "fp", "component_id"]
    assert [got[i] for i in range(4)] == [0, 0, 0, 0]  # no words at all
    assert got[5] == got[6] == 5
    assert near_duplicates(odd_docs.where("false")).count() == 0
