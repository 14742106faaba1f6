"""The multinomial naive Bayes model as three count tables.

The model stores counts, not probabilities: documents per class ``D(c)``, term occurrences per
class ``n(c,t)`` and tokens per class ``T(c)``. Counts compare exactly and add up across corpora.
Scoring derives, per class, ``log10 D(c)/sum D`` and ``log10 T(c)``; an unseen term gets the
same likelihood as a term seen once, ``1 / T(c)``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.text import Tokenizer
from lexitally.operators import counts as C
from lexitally.sources import records as R

DOC_COUNTS_SCHEMA = "label string, n_docs bigint"
TERM_COUNTS_SCHEMA = "label string, term string, n bigint"
TOKEN_TOTALS_SCHEMA = "label string, n_tokens bigint"


@dataclass(frozen=True)
class NaiveBayesModel:
    doc_counts: DataFrame  # label, n_docs
    term_counts: DataFrame  # label, term, n (n > 0)
    token_totals: DataFrame  # label, n_tokens
    tokenizer: Tokenizer = field(default_factory=Tokenizer)

    def class_table(self) -> DataFrame:
        """label, n_docs, n_tokens, log_prior, log_tokens; one row per class of ``doc_counts``.

        A class without a positive token total fails the job when the table is evaluated.
        """
        joined = self.doc_counts.join(self.token_totals, "label", "left")
        n_tokens = F.when(
            F.col("n_tokens").isNull() | (F.col("n_tokens") <= 0),
            F.raise_error(F.concat(F.lit("class has no positive token total: "), F.col("label"))),
        ).otherwise(F.col("n_tokens"))
        total = F.sum("n_docs").over(Window.partitionBy())
        return joined.select(
            "label",
            "n_docs",
            n_tokens.alias("n_tokens"),
            F.log10(F.col("n_docs") / total).alias("log_prior"),
            F.log10(n_tokens).alias("log_tokens"),
        )

    def materialize(self) -> "NaiveBayesModel":
        """Cuts the lineage of the three tables with reliable checkpoints."""
        return replace(
            self,
            doc_counts=self.doc_counts.checkpoint(eager=True),
            term_counts=self.term_counts.checkpoint(eager=True),
            token_totals=self.token_totals.checkpoint(eager=True),
        )

    def save(self, path: str, totals_from_terms: bool = False) -> None:
        """Writes the three tables and the tokeniser settings, replacing earlier output.

        With ``totals_from_terms`` the token totals are summed from the term counts just
        written, instead of being computed again from the documents.
        """
        spark = self.doc_counts.sparkSession
        self.term_counts.select("label", "term", "n").write.mode("overwrite").parquet(f"{path}/term_counts")
        totals = self.token_totals
        if totals_from_terms:
            stored = spark.read.schema(TERM_COUNTS_SCHEMA).parquet(f"{path}/term_counts")
            totals = C.class_token_totals(stored)
        totals.select("label", "n_tokens").write.mode("overwrite").parquet(f"{path}/token_totals")
        self.doc_counts.select("label", "n_docs").write.mode("overwrite").parquet(f"{path}/doc_counts")
        settings = json.dumps({"pattern": self.tokenizer.pattern, "stop_words": list(self.tokenizer.stop_words)})
        spark.createDataFrame([(settings,)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{path}/tokenizer"
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayesModel":
        """Reads every part of a saved model with explicit schemas."""
        settings = json.loads(spark.read.text(f"{path}/tokenizer").first().value)
        return NaiveBayesModel(
            doc_counts=spark.read.schema(DOC_COUNTS_SCHEMA).parquet(f"{path}/doc_counts"),
            term_counts=spark.read.schema(TERM_COUNTS_SCHEMA).parquet(f"{path}/term_counts"),
            token_totals=spark.read.schema(TOKEN_TOTALS_SCHEMA).parquet(f"{path}/token_totals"),
            tokenizer=Tokenizer(settings["pattern"], tuple(settings["stop_words"])),
        )

    @staticmethod
    def from_records(
        doc_records: DataFrame, term_records: DataFrame, token_records: DataFrame, tokenizer: Tokenizer = Tokenizer()
    ) -> "NaiveBayesModel":
        """A model from the three key/value record tables, parsed as in :func:`parse_records`."""
        docs, terms, tokens = parse_records(doc_records, term_records, token_records)
        return NaiveBayesModel(docs, terms, tokens, tokenizer)

    def add(self, other: "NaiveBayesModel") -> "NaiveBayesModel":
        """The model of both corpora: counts add, labels match exactly."""
        return NaiveBayesModel(
            doc_counts=self.doc_counts.unionByName(other.doc_counts)
            .groupBy("label")
            .agg(F.sum("n_docs").cast("bigint").alias("n_docs")),
            term_counts=self.term_counts.unionByName(other.term_counts)
            .groupBy("label", "term")
            .agg(F.sum("n").cast("bigint").alias("n")),
            token_totals=self.token_totals.unionByName(other.token_totals)
            .groupBy("label")
            .agg(F.sum("n_tokens").cast("bigint").alias("n_tokens")),
            tokenizer=self.tokenizer,
        )


def fit(
    train_docs: DataFrame, tokenizer: Tokenizer = Tokenizer(), check_nonempty: bool = True, materialize: bool = False
) -> NaiveBayesModel:
    """Counts a model from labelled documents (columns label and text); null labels are skipped.

    With ``materialize`` the counts are checkpointed once, the token totals being summed from
    the checkpointed term counts, so later jobs never tokenise the training documents again.
    """
    labelled = train_docs.where(F.col("label").isNotNull())
    if check_nonempty and labelled.select("label").isEmpty():
        raise ValueError("no labelled training documents")
    doc_counts = C.class_doc_counts(labelled)
    term_counts = C.class_term_counts(labelled, tokenizer)
    if materialize:
        doc_counts = doc_counts.checkpoint(eager=True)
        term_counts = term_counts.checkpoint(eager=True)
        token_totals = C.class_token_totals(term_counts).checkpoint(eager=True)
    else:
        token_totals = C.class_token_totals(term_counts)
    return NaiveBayesModel(doc_counts, term_counts, token_totals, tokenizer)


def parse_records(doc_records: DataFrame, term_records: DataFrame, token_records: DataFrame):
    """Typed count tables from stored records.

    Document counts are decimal text, trimmed and parsed (unparsable text fails the job); a term
    key ``<class>@<term>`` splits at its last ``@``. Token totals are taken as stored.
    """
    raw = F.trim(F.col("value"))
    n_docs = F.when(
        raw.rlike(r"^[+-]?[0-9]+$"), raw.cast("bigint")
    ).otherwise(F.raise_error(F.concat(F.lit("document count is not an integer for class "), F.col("record_key"))))
    docs = doc_records.select(F.col("record_key").alias("label"), n_docs.alias("n_docs"))
    label, term = R.split_last_at(F.col("record_key"))
    terms = term_records.select(label.alias("label"), term.alias("term"), F.col("value").cast("bigint").alias("n"))
    tokens = token_records.select(F.col("record_key").alias("label"), F.col("value").cast("bigint").alias("n_tokens"))
    return docs, terms, tokens


def validate_records(doc_records: DataFrame, term_records: DataFrame, token_records: DataFrame) -> DataFrame:
    """Per class found in any stored table: whether its documents, tokens and terms agree."""
    docs, terms, tokens = parse_records(doc_records, term_records, token_records)
    summed = terms.groupBy("label").agg(
        F.sum("n").cast("bigint").alias("n_tokens_summed"), F.count(F.lit(1)).cast("bigint").alias("n_terms")
    )
    out = (
        docs.join(tokens.withColumnRenamed("n_tokens", "n_tokens_stored"), "label", "full")
        .join(summed, "label", "full")
        .select(
            "label",
            "n_docs",
            "n_tokens_stored",
            F.coalesce("n_tokens_summed", F.lit(0)).cast("bigint").alias("n_tokens_summed"),
            F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
        )
    )
    consistent = (
        F.col("n_docs").isNotNull()
        & F.col("n_tokens_stored").isNotNull()
        & (F.col("n_docs") > 0)
        & (F.col("n_tokens_stored") == F.col("n_tokens_summed"))
        & (F.col("n_tokens_summed") > 0)
    )
    return out.withColumn("consistent", F.coalesce(consistent, F.lit(False)))
