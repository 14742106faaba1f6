"""Corpus profiles and vocabulary coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import Tokenizer, is_valid_utf8
from lexitally.operators.scoring import doc_term_frequencies


def corpus_profile(docs: DataFrame, tokenizer: Tokenizer = Tokenizer()) -> DataFrame:
    """Per (split, label): files, bytes, empty and undecodable files, token-free files, tokens."""
    n_tok = F.size(tokenizer.kept(F.col("text")))
    per_doc = docs.select(
        "split", "label", "length", is_valid_utf8(F.col("content")).alias("valid"), n_tok.alias("tokens")
    )
    return per_doc.groupBy("split", "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.sum((F.col("length") == 0).cast("int")).cast("bigint").alias("empty_files"),
        F.sum((~F.col("valid")).cast("int")).cast("bigint").alias("invalid_utf8"),
        F.sum((F.col("tokens") == 0).cast("int")).cast("bigint").alias("no_token_files"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.max("length").cast("bigint").alias("max_bytes"),
        (F.sum("tokens") / F.count(F.lit(1))).alias("mean_tokens"),
    )


def oov_rate(test_docs: DataFrame, vocabulary: DataFrame, tokenizer: Tokenizer = Tokenizer()) -> DataFrame:
    """Per test document: kept tokens, those outside the training vocabulary, and their share.

    Terms are counted per document before they meet the vocabulary, and only those that it lacks go on.
    """
    lengths = test_docs.select("doc_id", F.size(tokenizer.kept(F.col("text"))).cast("bigint").alias("tokens"))
    unseen = doc_term_frequencies(test_docs, ["doc_id"], tokenizer).join(vocabulary.select("term"), "term", "left_anti")
    counted = lengths.join(unseen.groupBy("doc_id").agg(F.sum("tf").alias("unseen")), "doc_id", "left")
    return counted.select(
        "doc_id",
        "tokens",
        F.coalesce("unseen", F.lit(0)).cast("bigint").alias("unseen"),
        F.try_divide(F.coalesce("unseen", F.lit(0)), "tokens").cast("double").alias("unseen_share"),
    )
