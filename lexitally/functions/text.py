"""Text expressions shared by training and scoring.

All of them are built-in Spark SQL expressions, so they run inside whole-stage code generation
(higher-order array functions are evaluated on the JVM as well); no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters and the slash.
TOKEN_PATTERN = "[/a-zA-Z]+"

# The fixed, case-sensitive stop words dropped in training and scoring alike.
STOP_WORDS = ("A", "a", "the", "an", "in", "on", "and", "The", "As", "as", "AND")


@dataclass(frozen=True)
class Tokenizer:
    """Tokeniser settings, stored with a model so that scoring splits text as training did."""

    pattern: str = TOKEN_PATTERN
    stop_words: tuple[str, ...] = field(default=STOP_WORDS)

    def raw(self, text: Column) -> Column:
        return raw_tokens(text, self.pattern)

    def kept(self, text: Column) -> Column:
        return kept_tokens(text, self.pattern, self.stop_words)


def decode_utf8(content: Column) -> Column:
    """Bytes to text as UTF-8, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def is_valid_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def raw_tokens(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Every match of the token pattern, in order; null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def drop_stop_words(tokens: Column, stop_words=STOP_WORDS) -> Column:
    """Removes stop words from a token array, keeping order, case and repeats."""
    words = list(stop_words)
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def kept_tokens(text: Column, pattern: str = TOKEN_PATTERN, stop_words=STOP_WORDS) -> Column:
    return drop_stop_words(raw_tokens(text, pattern), stop_words)
