"""Token counts under a byte-level BPE vocabulary with word ends, without producing the tokens.

Unseen words of many texts are held together as one ragged array of symbols. Each round finds the
lowest-ranked pair of every sequence and merges it in all of them at once; a sequence without a
known pair is finished, and its surviving symbols are its tokens. Sequences don't influence each
other, so the counts are those of merging each one alone.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase, Sequence
from tokenizers.pre_tokenizers import Split

WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Characters at which Python splits words though they are no white space in Unicode.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Words whose counts one Python worker keeps before it starts anew; bounds memory only.
KNOWN_WORDS = 700_000
#: Texts whose unseen words are merged together.
TEXTS = 512
NONE = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class MergeTable:
    """Pairs of symbols with their rank and the symbol that they become."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        model, end = spec["model"], spec["model"].get("end_of_word_suffix")
        if model["type"] != "BPE" or not end:
            raise ValueError("a BPE vocabulary with word ends is needed")
        vocab = model["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.size = len(vocab)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs])[order]
        self.inner = np.array([vocab[c] for c in byte_symbols()])
        self.last = np.array([vocab[c + end] for c in byte_symbols()])
        specials = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, specials)) or "(?!)")
        self.special_start = min((s[:2] for s in specials), default="\0")
        # Which characters are letters, and their lower-case forms, depend on the version of Unicode. Outside of
        # ASCII the tokenizer library decides.
        self.ascii_parts = regex.compile(WORD_PARTS)
        self.normalizer = Sequence([NFC(), Lowercase()])
        self.splitter = Split(Regex(WORD_PARTS), "removed", invert=True)
        self.known: dict[str, int] = {}

    def surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Symbols left of each sequence, of ``lengths`` at least 1, once no pair can be merged."""
        left = lengths.copy()
        sequence = np.repeat(np.arange(len(lengths)), lengths)
        while len(symbols):
            key = symbols * self.size
            key[:-1] += symbols[1:]
            at = np.searchsorted(self.keys, key)
            at[at == len(self.keys)] = 0
            ends = np.append(sequence[1:] != sequence[:-1], True)
            rank = np.where(ends | (self.keys[at] != key), NONE, self.ranks[at])
            starts = np.append(0, np.flatnonzero(ends)[:-1] + 1)
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(rank, starts)
            left[sequence[starts]] = sizes
            best = np.repeat(lowest, sizes)
            going = best != NONE
            hits = np.flatnonzero(going & (rank == best))
            # In a run such as "aaa" hits overlap: from the left, every other one counts.
            new_run = np.diff(hits, prepend=-2) != 1
            hits = hits[(hits - hits[new_run][np.cumsum(new_run) - 1]) % 2 == 0]
            symbols[hits] = self.merged[at[hits]]
            going[hits + 1] = False
            symbols, sequence = symbols[going], sequence[going]
        return left

    def __parts(self, word: str) -> list[str]:
        """A word in lower case, cut where merges end."""
        if word.isascii():
            return self.ascii_parts.findall(word.lower())
        return [part for part, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word))]

    def __learn(self, words: list[str]) -> None:
        parts = [self.__parts(w) for w in words]
        raw = [p.encode() for w in parts for p in w]
        if raw:
            lengths = np.fromiter(map(len, raw), np.int64, len(raw))
            data = np.frombuffer(b"".join(raw), np.uint8)
            symbols = self.inner[data]
            ends = np.cumsum(lengths) - 1
            symbols[ends] = self.last[data[ends]]
            word = np.repeat(np.arange(len(words)), [len(w) for w in parts])
            totals = np.bincount(word, self.surviving(symbols, lengths), len(words)).astype(int)
            self.known.update(zip(words, totals.tolist()))
        else:
            self.known.update(dict.fromkeys(words, 0))

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; 0 for a null or empty one."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        extra, words = [], []
        for text in texts:
            text, n = text or "", 0
            if self.special_start in text:
                text, n = self.special.subn(" ", text)
            extra.append(n)
            words.append(regex.split(r"\s+", text) if any(c in text for c in SEPARATORS) else text.split())
        self.__learn(list(set().union(*words).difference(self.known)))
        return [n + sum(map(self.known.__getitem__, w)) for n, w in zip(extra, words)]


@lru_cache(maxsize=2)
def merge_table(file: str) -> MergeTable:
    """The table of this Python process, kept between batches and tasks."""
    return MergeTable(file)


def count_tokens(text: Column | str, file: str) -> Column:
    """Tokens of each whole text as the ``tokenizers`` library counts them for the vocabulary ``file``.

    Special tokens inside a text count once each; none are added. Null and empty texts have none.
    """

    @F.pandas_udf("bigint")
    def tokens_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = merge_table(file)
        for texts in batches:
            slices = (texts[k : k + TEXTS].tolist() for k in range(0, len(texts), TEXTS))
            yield pd.Series([n for some in slices for n in table.count(some)], dtype="int64")

    return tokens_of(text)
