"""A quality classifier trained by two views that teach each other.

One classifier sees the text (hashed character n-grams), the other the page's metadata. In each round both
label unlabelled documents, and what one is confident about is added to what the other learns from. Each
view is then calibrated on labelled documents held back from training. As the views are taken to be
independent given the quality, their log odds add up once the prior is counted only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm import ftrl, ngrams

ORDERS = (1, 2, 3, 4)
METADATA = ["source", "lang", "n_chars"]
METADATA_SIZE = 4096
#: Probability from which a view's label is passed on.
CONFIDENT = 0.95


def metadata_row(source: str | None, lang: str | None, n_chars: float | None) -> ftrl.Row:
    """Buckets of the source, the language and the order of magnitude of the length, and of their pairs."""
    size = "none" if n_chars is None or pd.isna(n_chars) else str(int(2 * np.log2(max(n_chars, 1))))
    facts = [f"source={source}", f"lang={lang}", f"size={size}"]
    names = facts + [f"{facts[0]} {facts[2]}", f"{facts[1]} {facts[2]}"]
    at = np.unique([crc32(n.encode("utf-8", "surrogatepass")) % METADATA_SIZE for n in names])
    return at, np.full(len(at), 1 / np.sqrt(len(at)))


@dataclass
class QualityModel:
    """Both views; class 1 is a good document. Without labels of both classes there are no views."""

    idf: np.ndarray
    text: ftrl.Model | None = None
    metadata: ftrl.Model | None = None
    prior: float = 0.0

    def score(self, text: str | None, source, lang, n_chars) -> tuple[float | None, float | None, float | None]:
        """Probability of being good by text, by metadata and by both; nulls without a model."""
        if self.text is None:
            return None, None, None
        a = self.text.logits(ngrams.weigh(ngrams.counts(text or "", ORDERS), self.idf))
        b = self.metadata.logits(metadata_row(source, lang, n_chars))
        odds = a[1] - a[0], b[1] - b[0], a[1] - a[0] + b[1] - b[0] - self.prior
        return tuple(float(1 / (1 + np.exp(-np.clip(x, -500, 500)))) for x in odds)

    def column(self, text: str = "text") -> Column:
        """Struct of ``text``, ``metadata`` and ``both`` for each document."""

        @F.pandas_udf("text double, metadata double, both double")
        def scored(texts: pd.Series, sources: pd.Series, langs: pd.Series, sizes: pd.Series) -> pd.DataFrame:
            rows = [self.score(*row) for row in zip(texts, sources, langs, sizes)]
            return pd.DataFrame(rows, columns=["text", "metadata", "both"], dtype="float64")

        return scored(text, *METADATA)


def teach(views: list[list[ftrl.Row]], labels: np.ndarray, sizes: list[int], rounds: int) -> list[ftrl.Model]:
    """Co-trains one model per view; ``labels`` are 0, 1, or -1 for unlabelled rows."""
    known = [labels.copy() for _ in views]
    for k in range(rounds + 1):
        models = []
        for rows, own, size in zip(views, known, sizes):
            at = np.flatnonzero(own >= 0)
            models.append(ftrl.train([rows[i] for i in at], own[at], 2, size, seed=k))
        if k == rounds:
            break
        known = [labels.copy() for _ in views]
        for giver, model in enumerate(models):
            for i in np.flatnonzero(labels < 0):
                p = model.probabilities(views[giver][i])
                if p.max() >= CONFIDENT:
                    known[1 - giver][i] = p.argmax()
    return models


def train(docs: DataFrame, labels: DataFrame, labelled: int = 4000, unlabelled: int = 3000, rounds: int = 3) -> QualityModel:
    """Learns from ``docs`` (doc_id, text and metadata) and ``labels`` (doc_id, good: boolean).

    About ``labelled`` and ``unlabelled`` documents are sampled by a hash of their id for the classifiers;
    n-gram statistics cover all documents. Null labels count as none, and a document with contradicting labels
    isn't good. Each row that repeats an id counts as a document of its own. Null and empty texts have no n-grams:
    such documents are told apart by their metadata.
    """
    docs = docs.select("doc_id", "text", *METADATA)
    labels = labels.where("good is not null and doc_id is not null").select("doc_id", F.col("good").cast("int").alias("good"))
    idf = ngrams.inverse_document_frequencies(docs.select("text"), lower=False, orders=ORDERS)
    share = labelled / max(labels.count(), 1), unlabelled / max(docs.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    # At most about the larger of the two sample sizes.
    drawn = labels.where(draw < max(share)).groupBy("doc_id").agg(F.min("good").alias("good"))
    sample = docs.where(draw < max(share)).join(F.broadcast(drawn), "doc_id", "left")
    sample = sample.where(F.when(F.col("good").isNull(), draw < share[1]).otherwise(draw < share[0]))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [ngrams.weigh(ngrams.counts(t or "", ORDERS), idf) for t in b.text]
            yield b[["doc_id", "good", *METADATA]].assign(
                buckets=[a.astype("<u2").tobytes() for a, _ in found], weights=[w.astype("<f2").tobytes() for _, w in found]
            )

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join(f"{c} {kinds[c]}" for c in ["doc_id"]) + ", good int, " + ", ".join(f"{c} {kinds[c]}" for c in METADATA)
    rows = sample.mapInPandas(features, schema + ", buckets binary, weights binary").toPandas()
    rows = rows.sort_values("doc_id", kind="stable").reset_index(drop=True)
    good = rows.good.fillna(-1).to_numpy(int)
    # Two bytes each for a bucket and its weight keep the sample small on the driver.
    vectors = [(np.frombuffer(a, "<u2"), np.frombuffer(w, "<f2")) for a, w in zip(rows.buckets, rows.weights)]
    views = [vectors, [metadata_row(*r) for r in rows[METADATA].itertuples(index=False)]]
    back = (good >= 0) & (np.cumsum(good >= 0) % 4 == 0)
    if len(set(good[(good >= 0) & ~back])) < 2:
        return QualityModel(idf)
    own, held = np.flatnonzero(~back), np.flatnonzero(back)
    models = teach([[v[i] for i in own] for v in views], good[own], [ngrams.SIZE, METADATA_SIZE], rounds)
    text, metadata = (ftrl.calibrate(m, [v[i] for i in held], good[held]) for m, v in zip(models, views))
    positive = good[good >= 0].mean()
    return QualityModel(idf, text, metadata, float(np.log(positive / (1 - positive))))
