"""Personal data in texts: addresses of people and machines, card and phone numbers.

Patterns find what stands alone. They miss numbers that run into each other, such as a phone number followed
by a card number, as the whole then has too many digits. A skip-chain conditional random field (see
``skip_chain``) learns from what the patterns found how such data look and which words come before them, and
labels every token that has a digit or an ``@``. Words without either are never part of personal data here, so
they cut the chain. Tokens that repeat each other anywhere in a document are joined, so one clear occurrence
also settles the unclear ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.skip_chain import Field, Graph, Labels, train as train_field

KINDS = ("email", "ip", "card", "phone")
LABELS = Labels(len(KINDS))

LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never starts within a run of digits whose start failed, as the rest of the run would fail alike.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CARD_DIGITS, PHONE_DIGITS = (12, 19), (9, 15)

#: A token: a run of these characters that has a digit or an @.
RUN = r"A-Za-z0-9@._%+()\-"
TOKEN = re.compile(rf"(?<![{RUN}])[A-Za-z._%+()\-]*+[0-9@][{RUN}]*+")
WORD_BEFORE = re.compile(r"([^\W\d_]+)[\s:=#.,]*$")
WORD_BUCKETS = 512
#: Values of each feature: shape with digits and check sum, shape, digits, sign at the start, dash, word before.
SIZES = (7 * 21 * 3, 7, 21, 3, 2, WORD_BUCKETS + 1)
FIRST = np.cumsum((0, *SIZES))[:-1]
#: Documents that the field is trained on, and the tokens beyond which a document isn't used for that.
SAMPLE_DOCUMENTS, SAMPLE_TOKENS = 4000, 5000
#: Tokens that are labelled at once.
BATCH_TOKENS = 50_000

Span = tuple[int, int, int]  # start, place in KINDS, end


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, 0, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def spans_by_pattern(text: str) -> tuple[list[Span], bool]:
    """Spans of all kinds, and whether some match had too many digits, so that it may hold several."""
    found, crowded = list(_emails(text)), False
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(map(_byte, m.groups()))]
    for kind, pattern, (least, most) in ((2, CARD, CARD_DIGITS), (3, PHONE, PHONE_DIGITS)):
        for m in pattern.finditer(text):
            digits = _digits(m[0])
            crowded |= len(digits) > most
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found), crowded


@dataclass
class Tokens:
    """The tokens of a document, with their places, as a graph for the field."""

    starts: list[int]
    ends: list[int]
    graph: Graph

    @classmethod
    def of(cls, text: str) -> Tokens:
        starts, ends, features, chain, skip, last = [], [], [], [], [], {}
        for m in TOKEN.finditer(text):
            token = m[0].strip("._%-").rstrip("(+")
            if not token:
                continue
            start = m.start() + m[0].index(token)
            k = len(starts)
            if k and 0 < start - ends[-1] < 3 and not text[ends[-1] : start].strip(" "):
                chain.append((k - 1, k))
            digits = _digits(token)
            features.append(_features(token, digits, text[max(0, start - 40) : start]))
            alike = digits[-7:] if len(digits) > 3 and not re.search("[A-Za-z@.]", token) else token.lower() if len(token) > 6 else None
            if alike is not None:
                if alike in last:
                    skip.append((last[alike], k))
                last[alike] = k
            starts.append(start)
            ends.append(start + len(token))
        pairs = (np.array(p, int).reshape(-1, 2) for p in (chain, skip))
        return cls(starts, ends, Graph(np.array(features, np.int32).reshape(-1, len(SIZES)), *pairs))

    def truth(self, spans: list[Span]) -> np.ndarray:
        """The label of each token under given spans."""
        labels, at = np.zeros(len(self.starts), int), np.array(self.ends)
        for start, kind, end in spans:
            first = np.searchsorted(at, start, "right")
            for k in range(first, len(at)):
                if self.starts[k] >= end:
                    break
                labels[k] = 1 + 2 * kind + (k > first)
        return labels

    def spans(self, labels: np.ndarray, text: str) -> list[Span]:
        """The spans that labels describe, without brackets and signs at their ends."""
        follows = {k for _, k in self.graph.chain.tolist()}
        found, last = [], 0
        for k in np.flatnonzero(labels).tolist():
            kind, more = divmod(int(labels[k]) - 1, 2)
            if more and found and last == k - 1 and k in follows and found[-1][1] == kind:
                found[-1] = (*found[-1][:2], self.ends[k])
            else:
                found.append((self.starts[k], kind, self.ends[k]))
            last = k
        out = []
        for start, kind, end in found:
            body = text[start:end]
            inner = body.rstrip("()+") if kind == 3 else body.strip("()+")
            if inner:
                start += body.index(inner)
                out.append((start, kind, start + len(inner)))
        return out


def _features(token: str, digits: str, before: str) -> list[int]:
    count = min(len(digits), 20)
    parts = token.split(".")
    if "@" in token:
        shape = 0 if "." in token.partition("@")[2] else 1
    elif re.search("[A-Za-z]", token):
        shape = 2
    elif len(parts) == 4 and all(p.isdigit() and _byte(p) for p in parts):
        shape = 3
    elif len(parts) > 1:
        shape = 4
    else:
        shape = 5 if token == digits else 6
    check = (2 if passes_luhn(digits) else 1) if CARD_DIGITS[0] <= len(digits) <= CARD_DIGITS[1] else 0
    word = WORD_BEFORE.search(before)
    bucket = 1 + zlib.crc32(word[1].lower().encode()) % WORD_BUCKETS if word else 0
    values = ((shape * 21 + count) * 3 + check, shape, count, "+(".find(token[0]) + 1, "-" in token, bucket)
    return [int(f + v) for f, v in zip(FIRST, values)]


@dataclass
class Finder:
    """Finds personal data by the patterns, and by the field if there were examples to train one."""

    field: Field | None

    def find(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text its spans in order: kind, start, end (both in code points) and whether a pattern found it."""
        found, waiting, size = [], [], 0

        def label() -> None:
            labels = self.field.marginals(Graph.joined([t.graph for _, t in waiting])).argmax(axis=1)
            done = 0
            for k, tokens in waiting:
                own = labels[done : done + len(tokens.starts)]
                done += len(own)
                found[k] = merged(found[k], tokens.spans(own, texts[k]))

        for k, text in enumerate(texts):
            found.append([(*s, True) for s in spans_by_pattern(text)[0]] if text else [])
            tokens = Tokens.of(text) if text and self.field else None
            if tokens and tokens.starts:
                waiting.append((k, tokens))
                size += len(tokens.starts)
            if size > BATCH_TOKENS:
                label()
                waiting, size = [], 0
        if waiting:
            label()
        return [[{"kind": KINDS[kind], "start": s, "end": e, "by_pattern": own} for s, kind, e, own in spans] for spans in found]

    def column(self, text: str = "text") -> Column:
        """The spans of a text column; null and empty texts have none."""
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "by_pattern": pa.bool_()}))

        @F.arrow_udf("array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")
        def spans(texts: pa.Array) -> pa.Array:
            return pa.array(self.find(texts.to_pylist()), kind)

        # Texts without a digit or an @ have nothing to find and stay in the JVM.
        return spans(F.when(F.col(text).rlike("[0-9@]"), F.col(text)))


def merged(sure: list[tuple], more: list[Span]) -> list[tuple]:
    """Adds those spans that overlap none of the sure ones; both are sorted by their start."""
    out, reach, k = list(sure), 0, 0
    for start, kind, end in more:
        while k < len(sure) and sure[k][0] < end:
            reach = max(reach, sure[k][2])
            k += 1
        if reach <= start:
            out.append((start, kind, end, False))
    return sorted(out)


def train(docs: DataFrame, text: str = "text") -> Finder:
    """A finder trained on what the patterns find in a sample of the texts.

    At most ``SAMPLE_DOCUMENTS`` distinct texts with a digit or an ``@`` take part. Left out are those with more
    than ``SAMPLE_TOKENS`` tokens, and those where a match had too many digits, so that the field never learns
    to pass over data that run into each other. Without any example the finder has the patterns alone.
    """
    texts = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]")).withColumn("draw", F.xxhash64("text"))
    drawn = texts.select("draw").distinct().orderBy("draw").limit(SAMPLE_DOCUMENTS)
    last = drawn.agg(F.max("draw")).first()[0]
    if last is None:
        return Finder(None)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for draw, text in zip(batch.draw, batch.text):
                spans, crowded = spans_by_pattern(text)
                tokens = Tokens.of(text)
                if not crowded and 0 < len(tokens.starts) <= SAMPLE_TOKENS:
                    g = tokens.graph
                    rows.append((draw, *(a.astype(np.int32).tobytes() for a in (g.features, g.chain, g.skip, tokens.truth(spans)))))
            yield pd.DataFrame(rows, columns=["draw", "features", "chain", "skip", "truth"])

    sample = texts.where(F.col("draw") <= last).mapInPandas(read, "draw bigint, features binary, chain binary, skip binary, truth binary")
    rows = sample.dropDuplicates(["draw"]).toPandas().sort_values("draw")
    whole = lambda raw, width: np.frombuffer(raw, np.int32).reshape(-1, width)
    if not len(rows):
        return Finder(None)
    graphs = [Graph(whole(r.features, len(SIZES)), whole(r.chain, 2), whole(r.skip, 2)) for r in rows.itertuples()]
    truth = np.concatenate([np.frombuffer(r.truth, np.int32) for r in rows.itertuples()])
    if not truth.any():
        return Finder(None)
    # Data that run into each other were left out, so every chain is also shown with another one right after it.
    # No word comes before a number that follows another.
    alone = Graph.joined(graphs)
    close = alone.spliced()
    close.features = close.features.copy()
    close.features[:, -1] = FIRST[-1]
    return Finder(train_field(Graph.joined([alone, close]), np.tile(truth, 2), LABELS, sum(SIZES)))
