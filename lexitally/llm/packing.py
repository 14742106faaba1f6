"""Packing documents into training windows, next to the documents they resemble.

All documents are first dealt anew by their terms, so that similar ones come together wherever they were
stored, and then taken in shards. Each shard has an inverted index with BM25 weights, whose document
frequencies are those of the whole corpus. A seed document opens a window; its nearest unused
neighbours fill the rest, best first among those that still fit. When none fits, the best one is cut, and
what is left of it opens the next window as the new seed. So all windows are full but for the last of each
partition, which is cut into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.vector_search import halve
from lexitally.plans.workspace import run_dir

#: How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Documents that a group of similar ones has on average.
GROUP_DOCUMENTS = 512
#: Documents and tokens of one shard of the index, at which it is closed within a group.
SHARD_DOCUMENTS, SHARD_TOKENS = 1024, 1 << 22
#: Documents whose ids a task hands on together when it tokenises.
HANDED_ON = 1000
#: Tokens that one task packs, about.
PART_TOKENS = 1 << 22
#: Length of the vectors that stand for documents when they are grouped, and how many of them are sampled.
DIRECTIONS, SAMPLE = 64, 20_000
#: The usual BM25 parameters: saturation of repeated terms and weight of the length.
K1, B = 1.2, 0.75
PIECES = "doc_id {id}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@lru_cache(maxsize=2)
def encoding(rank_file: str):
    """The tokenizer of a rank file; the end-of-text marker in a text becomes the id after the ranks."""
    import tiktoken

    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str | None, rank_file: str) -> np.ndarray:
    """Ids of a whole text followed by id 0, which parts it from the next one."""
    ids = encoding(rank_file).encode_to_numpy(text, allowed_special="all") if text else ()
    return np.append(ids, 0).astype("<u4")


def tokenize(docs: DataFrame, rank_file: str) -> DataFrame:
    """Stores the ids of ``doc_id`` and ``text`` rows once, for all later steps, and a number for each row.

    Ids take two bytes each where the vocabulary allows it.
    """
    small = _id_type(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for part in (batch.slice(i, HANDED_ON) for batch in batches for i in range(0, len(batch), HANDED_ON)):
            ids = [token_ids(t.as_py(), rank_file).astype(small).tobytes() for t in part["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "row": np.arange(row, row + len(part)), "ids": pa.array(ids, pa.binary())})
            row += len(part)

    path = run_dir(docs.sparkSession, "token-ids")
    docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row bigint, ids binary").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _id_type(rank_file: str) -> str:
    return "<u2" if encoding(rank_file).n_vocab <= 1 << 16 else "<u4"


def _arrays(ids: pa.Array, small: str) -> Iterator[np.ndarray]:
    """The ids of each document where they lie in the batch, without a copy."""
    return (np.frombuffer(document.as_buffer(), small) for document in ids)


def document_frequencies(tokens: DataFrame, rank_file: str) -> tuple[np.ndarray, int]:
    """For each token id, the documents that hold it, and the length of all documents together.

    One row per token of the vocabulary is gathered.
    """
    small, size = _id_type(rank_file), encoding(rank_file).n_vocab

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 1, np.int64)  # the last place adds up the lengths
        for batch in batches:
            for ids in _arrays(batch["ids"], small):
                found[np.unique(ids)] += 1
                found[-1] += len(ids)
        yield pa.RecordBatch.from_pydict({"token": np.flatnonzero(found).astype(np.int32), "n": found[found > 0]})

    rows = tokens.select("ids").mapInArrow(count, "token int, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(size + 1, np.int64)
    total[rows.token.to_numpy(int)] = rows.n
    return total[:-1], int(total[-1])


@lru_cache(maxsize=1)
def _directions(terms: int) -> np.ndarray:
    drawn, found = np.random.default_rng(0), np.empty((terms, DIRECTIONS), np.float32)
    for start in range(0, terms, 4096):  # all at once, the draws would take three times the memory of the result
        found[start : start + 4096] = drawn.normal(size=found[start : start + 4096].shape)
    return found


def sketch(ids: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """A short vector for a document; those of documents with the same rare terms are close."""
    terms, often = np.unique(ids, return_counts=True)
    return (idf[terms] ** 2 * often / len(ids)) @ _directions(len(idf))[terms]


@dataclass
class Order:
    """An order of all documents that keeps similar ones together, learnt from the sketches of a sample."""

    centroids: np.ndarray
    keys: np.ndarray

    def __post_init__(self) -> None:
        self.squares = (self.centroids**2).sum(axis=1)

    @classmethod
    def over(cls, sketches: np.ndarray, groups: int) -> Order:
        order = cls(np.array(halve(sketches, groups)), np.empty(0))
        order.keys = np.sort([order.key(s) for s in sketches])
        return order

    def key(self, vector: np.ndarray) -> float:
        """The group with the nearest centroid, and as a fraction the place along one direction within it."""
        group = (self.squares - 2 * (self.centroids @ vector)).argmin()
        return float(group + 0.5 + np.arctan(vector[0]) / np.pi)

    def part(self, key: float, draw: float, parts: int) -> int:
        """Which of ``parts`` about equal parts has the key; ``draw``, from 0 to 1, spreads many equal keys."""
        first, last = np.searchsorted(self.keys, key), np.searchsorted(self.keys, key, "right")
        return min(int((first + draw * (last - first)) * parts / len(self.keys)), parts - 1)


def bring_together(tokens: DataFrame, rank_file: str, idf: np.ndarray, count: int, length: int) -> DataFrame:
    """Deals all stored documents anew, so that similar ones follow each other: doc_id, row, group, ids."""
    small = _id_type(rank_file)
    draw = F.pmod(F.xxhash64("row"), F.lit(1_000_000)) / 1e6

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row": batch.row, "vector": [sketch(np.frombuffer(b, small), idf).tobytes() for b in batch.ids]})

    drawn = tokens.where(draw < SAMPLE / count).select("row", "ids").mapInPandas(sketches, "row bigint, vector binary").toPandas()
    points = np.array([np.frombuffer(v) for v in drawn.sort_values("row").vector]).reshape(-1, DIRECTIONS)
    if not len(points):
        points = np.zeros((1, DIRECTIONS))
    # A group needs a few sampled documents; larger ones are searched in the order of their keys.
    order = Order.over(points, max(1, min(count // GROUP_DOCUMENTS, len(points) // 8)))
    parts = -(-length // PART_TOKENS)

    @F.arrow_udf("struct<key: double, part: int>")
    def place(ids: pa.Array, draws: pa.Array) -> pa.Array:
        keys = [order.key(sketch(document, idf)) for document in _arrays(ids, small)]
        found = [order.part(key, at, parts) for key, at in zip(keys, draws.to_numpy())]
        return pa.StructArray.from_arrays([pa.array(keys, pa.float64()), pa.array(found, pa.int32())], ["key", "part"])

    # Only the places come back from Python; the ids themselves stay in Spark.
    placed = tokens.withColumn("place", place("ids", draw)).select("*", "place.*")
    dealt = placed.repartitionById(parts, F.col("part")).sortWithinPartitions("key", "row")
    return dealt.select("doc_id", "row", F.floor("key").alias("group"), "ids")


class Index:
    """BM25 inverted index of one shard; terms are token ids."""

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.terms = [np.unique(d, return_counts=True) for d in documents]
        term = np.concatenate([t for t, _ in self.terms])
        often = np.concatenate([n for _, n in self.terms])
        owner = np.repeat(np.arange(len(documents)), [len(t) for t, _ in self.terms])
        length = np.array([len(d) for d in documents])[owner]
        weight = idf[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * length / mean_length))
        self.size = len(documents)
        # Terms of more than a quarter of the documents have a full row of weights, which is faster to add.
        common = np.flatnonzero(np.bincount(term, minlength=len(idf)) * 4 > self.size)
        self.row = np.full(len(idf), -1)
        self.row[common] = np.arange(len(common))
        self.full = np.zeros((len(common), self.size))
        row = self.row[term]
        self.full[row[row >= 0], owner[row >= 0]] = weight[row >= 0]
        term, owner, weight = term[row < 0], owner[row < 0], weight[row < 0]
        order = np.argsort(term, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.starts = np.append(0, np.cumsum(np.bincount(term, minlength=len(idf))))

    def scores(self, document: int) -> np.ndarray:
        """Score of every document of the shard for the terms of one of them."""
        terms = self.terms[document][0]
        row = self.row[terms]
        terms = terms[row < 0]
        starts, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
        return self.full[row[row >= 0]].sum(axis=0) + np.bincount(self.owner[at], self.weight[at], self.size)


class Windows:
    """Sequences filled one after another; finished pieces wait in ``rows``."""

    def __init__(self, size: int, first: int):
        self.size, self.sequence = size, first
        self.open: list[tuple] = []
        self.used = 0
        self.rows: list[tuple] = []

    @property
    def space(self) -> int:
        return self.size - self.used

    def place(self, doc_id, ids: np.ndarray, start: int = 0, total: int | None = None) -> None:
        """Appends a document, cut wherever a sequence is full."""
        total = len(ids) if total is None else total
        while len(ids):
            part, ids = ids[: self.space], ids[self.space :]
            self.open.append((doc_id, start, len(part), total, self.sequence, self.used, part.tobytes()))
            start += len(part)
            self.used += len(part)
            if not self.space:
                self.rows += self.open
                self.open, self.used, self.sequence = [], 0, self.sequence + 1

    def finish(self) -> None:
        """Cuts the last, unfilled sequence into ones whose lengths are powers of two."""
        rest, left, size = self.open, self.used, self.size
        self.open, self.used = [], 0
        for doc_id, start, _, total, _, _, raw in rest:
            ids = np.frombuffer(raw, "<u4")
            while len(ids):
                if not self.used:  # the next sequence takes the highest power of two that is left
                    self.size = 1 << (left.bit_length() - 1)
                    left -= self.size
                part, ids = ids[: self.space], ids[self.space :]
                self.place(doc_id, part, start, total)
                start += len(part)
        self.size = size


def _pack_shard(windows: Windows, names: list, documents: list[np.ndarray], idf: np.ndarray, mean_length: float) -> None:
    index = Index(documents, idf, mean_length)
    lengths = np.array([len(d) for d in documents])
    unused = np.ones(len(documents), bool)
    seed = 0
    while seed is not None:
        unused[seed] = False
        windows.place(names[seed], documents[seed])
        near = np.flatnonzero(unused)
        if not len(near):
            return
        near = near[np.argsort(-index.scores(seed)[near], kind="stable")]
        while windows.used and len(near):
            fits = np.flatnonzero(lengths[near] <= windows.space)
            if not len(fits):
                break
            one = near[fits[0]]
            unused[one] = False
            windows.place(names[one], documents[one])
            near = np.delete(near, fits[0])
        # The best neighbour left is cut at the end of the window, or opens a new one.
        seed = near[0] if len(near) else None


def pack(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text", window: int = 1024) -> DataFrame:
    """Pieces of documents in sequences of at most ``window`` tokens, with their ids.

    One row per piece: the document, where the piece starts in it, its length, the document's tokens with
    the closing id 0, the sequence and the offset there, and the ids as little-endian 32-bit integers.
    Each token of each document lies in exactly one piece. A null text is empty and still has its closing
    id; rows with null or repeated ids are packed like others. Other columns are left out. Where a
    document goes depends on the stored ids alone, so a repeated task gives the same sequences.
    """
    tokens = tokenize(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), rank_file)
    (frequency, length), small = document_frequencies(tokens, rank_file), _id_type(rank_file)
    count = max(int(frequency[0]), 1)  # every document has the closing id
    idf = np.log1p((count - frequency + 0.5) / (frequency + 0.5))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = Windows(window, TaskContext.get().partitionId() << 33)
        shard, held, last = [], 0, None
        columns = [c.split()[0] for c in PIECES.split(", ")]

        def packed() -> pd.DataFrame:
            if shard:  # in stored order, so that of equally good neighbours the first stored one is taken
                shard.sort(key=lambda d: d[0])
                _pack_shard(windows, [d[1] for d in shard], [d[2] for d in shard], idf, held / len(shard))
            rows, windows.rows = windows.rows, []
            return pd.DataFrame(rows, columns=columns)

        for batch in batches:
            for name, row, group, raw in zip(batch.doc_id.astype(object), batch.row, batch.group, batch.ids):
                if shard and (group != last or len(shard) == SHARD_DOCUMENTS or held >= SHARD_TOKENS):
                    yield packed()
                    shard, held = [], 0
                ids = np.frombuffer(raw, small).astype("<u4")
                shard.append((row, None if pd.isna(name) else name, ids))
                held, last = held + len(ids), group
        yield packed()
        shard = []
        windows.finish()
        yield packed()

    return bring_together(tokens, rank_file, idf, count, max(length, 1)).mapInPandas(run, PIECES.format(id=tokens.schema["doc_id"].dataType.simpleString()))
