"""What each named job returns equals a plain computation over the same tables."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from lexitally.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, name, *columns):
        table = pq.read_table(f"{self.folder}/{name}.parquet", columns=list(columns))
        return list(zip(*(table[c].to_pylist() for c in columns)))

    def texts(self):
        return {i: t or "" for i, t in self.rows("documents", "doc_id", "text")}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return Tables(data_root / request.param)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_archived_pages(spark, tables):
    pages = [(i, (html or "").encode()) for i, html in tables.rows("pages", "page_id", "html")]
    newest = defaultdict(lambda: -1)
    for i, body in pages:
        newest[body] = max(newest[body], i)
    want = []
    for i, body in pages:
        revisit = len(body) >= 1000 and newest[body] != i
        kind = ("revisit", newest[body]) if revisit else ("response", None)
        want.append((i, len(body), hashlib.sha1(body).hexdigest(), *kind))
    got = queries.archived_pages(spark, tables.folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_encoded_documents(spark, tables):
    library = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    got = by_id(queries.encoded_documents(spark, tables.folder))
    texts = tables.texts()
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        ids = library.encode(text)
        assert tuple(got[i])[1:] == (len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))


def test_quality_verdicts(spark, tables):
    got = by_id(queries.quality_verdicts(spark, tables.folder))
    texts = tables.texts()
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert tuple(got[i])[1:7] == (*counts, failed), i
        assert not (failed and got[i].kept)


def test_similar_embeddings(spark, tables):
    usable = {}
    for i, v in tables.rows("embeddings", "vec_id", "embedding"):
        if v is not None and None not in v and np.isfinite(v).all() and np.any(v):
            usable[i] = np.array(v, dtype=float)
    ids = np.array(sorted(usable))
    matrix = np.array([usable[i] for i in ids])
    got = defaultdict(list)
    for r in queries.similar_embeddings(spark, tables.folder).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r)
    asked = [i for i in usable if i % 100 == 0]
    assert set(got) == {i for i in asked if len(ids) > 1}
    found = total = 0
    for q, rows in got.items():
        away = np.sqrt(((matrix - usable[q]) ** 2).sum(axis=1))
        nearest = [(d, i) for d, i in sorted(zip(away, ids)) if i != q][:10]
        assert [r["rank"] for r in rows] == list(range(1, len(nearest) + 1))
        assert [(r.score, r.vec_id) for r in rows] == sorted((r.score, r.vec_id) for r in rows)
        for r in rows:
            assert r.vec_id != q and r.score == pytest.approx(np.linalg.norm(usable[q] - usable[r.vec_id]), abs=1e-12)
        found += len({r.vec_id for r in rows} & {i for _, i in nearest})
        total += len(nearest)
    assert found >= 0.9 * total


def test_document_languages(spark, tables):
    docs = {i: (t, lang) for i, t, lang in tables.rows("documents", "doc_id", "text", "lang")}
    held = {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in docs}
    learnt = {lang for i, (_, lang) in docs.items() if lang is not None and not held[i]}
    got = by_id(queries.document_languages(spark, tables.folder))
    assert {i: r.held_out for i, r in got.items()} == held
    for i, (text, _) in docs.items():
        assert 0 <= got[i].score <= 1
        assert got[i].lang_pred in (learnt if any(c.isalpha() for c in text or "") else {"und"}), i


def test_document_token_counts(spark, tables):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    want = {}
    for i, text in tables.texts().items():
        n = len(library.encode(text, add_special_tokens=False).ids)
        want[i] = (i, len(text.encode()), n, n > 2048)
    assert {i: tuple(r) for i, r in by_id(queries.document_token_counts(spark, tables.folder)).items()} == want


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = np.array([xxh64_intdigest(s.encode(), seed=42) for s in shingles], dtype=np.uint64)
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    return sum(1 << int(b) for b in np.flatnonzero(2 * bits.sum(axis=0) > len(hashes)))


def test_near_duplicate_documents(spark, tables):
    prints = {i: fingerprint(t) for i, t in tables.texts().items()}
    distinct = np.array(sorted(set(prints.values())), dtype=np.uint64)
    smallest = {p: min(i for i, q in prints.items() if q == p) for p in set(prints.values())}
    linked = [np.flatnonzero(np.bitwise_count(distinct ^ p) <= 3) for p in distinct]
    root = np.array([smallest[int(p)] for p in distinct])
    while True:
        lower = np.array([root[near].min() for near in linked])
        if (lower == root).all():
            break
        root = lower
    group = dict(zip(map(int, distinct), map(int, root)))
    got = by_id(queries.near_duplicate_documents(spark, tables.folder))
    assert {i: tuple(r) for i, r in got.items()} == {i: (i, f"{p:016x}", group[p]) for i, p in prints.items()}


def test_packed_documents(spark, tables):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, tables.folder).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    texts = tables.texts()
    assert pieces.keys() == texts.keys()
    total = 0
    for i, text in texts.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        total += len(ids)
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            at += r.length
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *ids[r.start : at]))
        assert at == len(ids)
    for rows in windows.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert len(windows) <= 1.05 * total / 1024 + 1


def test_sharded_documents(spark, tables):
    got = by_id(queries.sharded_documents(spark, tables.folder))
    want = {i: (i, len(t.encode()) + 1, zlib.crc32(t.encode()), "rows") for i, t in tables.texts().items()}
    assert {i: tuple(r)[:4] for i, r in got.items()} == want
    slots = defaultdict(list)
    for r in got.values():
        assert 0 <= r.shard < 16 and r.grown_shard is None
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(16)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
