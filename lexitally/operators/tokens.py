"""Token rows: one row per token occurrence, with its position among the document's raw tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import Tokenizer


def tokenize(docs: DataFrame, keys=("split", "doc_id"), tokenizer: Tokenizer = Tokenizer()) -> DataFrame:
    """Raw tokens in order: keys, pos (0-based among raw tokens), term. Token-free documents vanish."""
    return docs.select(*keys, F.posexplode(tokenizer.raw(F.col("text"))).alias("pos", "term"))


def remove_stop_words(tokens: DataFrame, tokenizer: Tokenizer = Tokenizer()) -> DataFrame:
    """Drops stop-word rows, keeping every other token with its original position."""
    words = list(tokenizer.stop_words)
    return tokens.where(~F.col("term").isin(words)) if words else tokens


def kept_token_rows(docs: DataFrame, keys=("label",), tokenizer: Tokenizer = Tokenizer()) -> DataFrame:
    """Kept tokens as rows (keys, term) without positions: the input of term counting."""
    # Dropping rows is compiled code, filtering an array is not.
    return remove_stop_words(docs.select(*keys, F.explode(tokenizer.raw(F.col("text"))).alias("term")), tokenizer)
