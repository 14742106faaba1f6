"""Near-duplicate groups by SimHash fingerprints.

Texts are linked when their 64-bit fingerprints differ in at most three bits. Cut in two segments, such
a pair has one segment with at most one differing bit. Each distinct fingerprint is therefore indexed
under 64 signatures: each segment with each of its bits deleted. Every linked pair shares a signature;
fingerprints that share one are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lexitally.operators.components import connected_components
from lexitally.plans.workspace import checkpoint_root

MAX_DISTANCE = 3
SEED = 42
#: Fingerprints under one signature are compared at once up to this many, by a search above.
SMALL_GROUP = 8


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text, repeats included, as an unsigned integer.

    A-Z are lower-cased; ASCII white space separates words. A text with fewer words than a shingle is
    one shingle, one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):  # a long text is counted piece by piece
        part = hashes[k : k + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """Fingerprint of each whole text as a ``bigint`` with the same 64 bits."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_DISTANCE


def _search(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected within one group, at most one for each fingerprint.

    Each fingerprint reached takes its unreached neighbours out of the group, so a dense group, however
    large, is soon exhausted.
    """
    found, rest = [], prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = _near(rest, one)
            if near.any():
                found.append((np.full(near.sum(), one), rest[near]))
                reached.extend(rest[near])
                rest = rest[~near]
    return found


def _links(signature: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
    """Verified links within the groups of equal neighbouring signatures."""
    starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
    sizes = np.diff(np.append(starts, len(signature)))
    found = []
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for gap in range(1, SMALL_GROUP):
        a, b = prints[:-gap], prints[gap:]
        same = small[gap:] & (signature[:-gap] == signature[gap:])
        near = same & _near(a, b)
        found.append((a[near], b[near]))
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        found.extend(_search(prints[starts[k] : starts[k] + sizes[k]]))
    u, v = (np.concatenate(x) for x in zip(*found))
    return pd.DataFrame({"u": u, "v": v}).drop_duplicates()


def _links_of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of rows sorted by signature; a group that spans batches is held until it is whole."""
    held = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch.signature.iloc[-1]
        cut = int(np.searchsorted(batch.signature.to_numpy(), last))
        if cut or (held and held[0].signature.iloc[-1] != last):
            whole = pd.concat([*held, batch.iloc[:cut]])
            held = []
            if len(whole):
                yield _links(whole.signature.to_numpy(), whole.fp.to_numpy())
        held.append(batch.iloc[cut:])
    if held:
        whole = pd.concat(held)
        yield _links(whole.signature.to_numpy(), whole.fp.to_numpy())


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``(u, v)`` between distinct fingerprints ``fp``.

    They connect exactly what is connected by all pairs within the distance; a group of close
    fingerprints gives a number of links in proportion to its size, not to its square.
    """
    # The number of the deleted bit, 0-63, stands below the rest of its segment.
    segment = lambda bit: F.when(bit < 32, F.col("fp").bitwiseAND(0xFFFFFFFF)).otherwise(F.shiftrightunsigned("fp", 32))
    deleted = lambda bit: F.expr("bigint(4294967295)") - F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 32).cast("int"))
    signature = lambda bit: F.shiftleft(segment(bit).bitwiseAND(deleted(bit)), 6) + bit
    bits = F.sequence(F.lit(0).cast("bigint"), F.lit(63).cast("bigint"))
    index = prints.select("fp", F.explode(F.transform(bits, signature)).alias("signature"))
    ordered = index.repartition("signature").sortWithinPartitions("signature", "fp")
    return ordered.select("signature", "fp").mapInPandas(_links_of_partition, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Each document's ``doc_id``, ``fp`` and ``component_id``, the smallest id that links reach from it.

    One row per input row; other columns are left out. Null texts have fingerprint zero, like texts
    without words, and link as any other. A null id is never the smallest unless its group has no other.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, shingle).alias("fp")).checkpoint()
    # Copies share a fingerprint: from here on, each is looked at once.
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(linked_fingerprints(distinct.select("fp"))).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")
