"""Language identification by character n-grams.

A sparse multinomial logistic regression on TF-IDF n-gram weights is trained by FTRL on a bounded sample
per language; document frequencies cover all training texts. Part of the sample is held back to set the
temperature, so that scores are probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm import ftrl, ngrams

LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    model: ftrl.Model | None

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if self.model is None or not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        p = self.model.probabilities(ngrams.weigh(ngrams.counts(text.lower()), self.idf))
        return self.languages[int(p.argmax())], float(p.max())

    def column(self, text: Column | str) -> Column:
        """Prediction for each whole text: a struct of ``language`` and ``score``."""

        @F.pandas_udf("language string, score double")
        def predicted(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.predict(t) for t in texts], columns=["language", "score"])

        return predicted(text)


def train(docs: DataFrame, text: str = "text", language: str = "lang", per_language: int = 1000) -> LanguageModel:
    """Learns from rows with a text and a language; others are ignored.

    About ``per_language`` distinct texts of each language are sampled by a hash of the text, all of them if there
    are fewer; document frequencies count every row. Without usable rows the model knows no language and
    answers ``und``.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null")
    sizes = {r.language: r["count"] for r in rows.select("language", F.xxhash64("text")).distinct().groupBy("language").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(ngrams.SIZE), None)
    idf = ngrams.inverse_document_frequencies(rows.select("text"))
    share = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k])))), F.col("language"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [ngrams.weigh(ngrams.counts(t.lower()), idf) for t in batch.text]
            packed = {"buckets": [a.astype("<u2").tobytes() for a, _ in found], "weights": [w.astype("<f4").tobytes() for _, w in found]}
            yield pd.DataFrame({"language": batch.language, **packed})

    sample = rows.where(draw < share).distinct().mapInPandas(features, "language string, buckets binary, weights binary").toPandas()
    sample = sample.sort_values("language", kind="stable").reset_index(drop=True)
    # Packed bytes keep the sample small on the driver.
    vectors = [(np.frombuffer(a, "<u2"), np.frombuffer(w, "<f4")) for a, w in zip(sample.buckets, sample.weights)]
    labels = sample.language.map({k: i for i, k in enumerate(languages)}).to_numpy(int)
    back = np.arange(len(labels)) % 5 == 4
    pick = lambda mask: ([vectors[i] for i in np.flatnonzero(mask)], labels[mask])
    model = ftrl.train(*pick(~back), len(languages), ngrams.SIZE)
    return LanguageModel(languages, idf, ftrl.calibrate(model, *pick(back)))
