"""Encoding and decoding with a SentencePiece model by way of a table of distinct marked words.

Such a model turns every space into a marker and puts one in front of the text. When no piece has a
marker after another character, no merge can cross from a word into the next marker. A text is then
the sequence of its marked words, each segmented independently: each distinct word is segmented
once per table, and the ids of a text are joined from its words by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: A marker, the further markers of its run, and the characters up to the next run. Spaces stand for markers.
MARKED_WORD = re.compile(" ( *[^ ]*)")
#: Unseen words segmented in one call.
JOINED = 64
#: Distinct words held by one Python worker before its table starts anew; bounds memory only.
TABLE_WORDS = 250_000
#: Texts whose words are looked up together.
TEXTS = 256


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker."""
    if MARK in text:
        text = text.replace(MARK, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return MARKED_WORD.findall(" " + text)
    return text.split(" ")


class WordTable:
    """Distinct marked words with their ids, as 32-bit integers in one byte string each."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("a piece of this model crosses into the next word")
        if self.model.encode("a  b ", out_type=str)[0] != MARK + "a" or self.model.decode(self.model.encode(" a ")) != " a ":
            raise ValueError("this model drops or merges spaces, so words can't be encoded on their own")
        self.starts = np.array([piece.startswith(MARK) for piece in pieces])
        self.words: dict[str, bytes] = {}

    def __learn(self, words: list[str]) -> None:
        """Segments words that the table lacks, most of them many to a call of the library."""
        plain = [w for w in words if w and w[0] != " "]
        for k in range(0, len(plain), JOINED):
            some = plain[k : k + JOINED]
            ids = np.array(self.model.encode(" ".join(some)), dtype=np.int32)
            # Each of these words has one marker, which starts its first piece.
            cuts = (4 * np.flatnonzero(self.starts[ids])).tolist()
            raw = ids.tobytes()
            self.words.update(zip(some, map(raw.__getitem__, map(slice, cuts, [*cuts[1:], len(raw)])), strict=True))
        for word in words:
            if not word:  # a marker alone is a piece, but the library gives an empty text no pieces
                self.words[word] = np.array([self.model.piece_to_id(MARK)], dtype=np.int32).tobytes()
            elif word[0] == " ":
                self.words[word] = np.array(self.model.encode(word), dtype=np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for a null or empty one."""
        if len(self.words) > TABLE_WORDS:
            self.words.clear()
        words = [marked_words(t) if t else [] for t in texts]
        self.__learn(list(set().union(*words).difference(self.words)))
        of = self.words.__getitem__
        return [np.frombuffer(b"".join(map(of, w)), dtype=np.int32) for w in words]


@lru_cache(maxsize=2)
def word_table(model_file: str) -> WordTable:
    """The table of this Python process; its words are kept between the batches of a task."""
    return WordTable(model_file)


def encode(text: Column | str, model_file: str) -> Column:
    """Ids of each text as ``array<int>``, exactly as the library's ``encode`` gives them.

    Null and empty texts have no ids. Texts of any length are encoded whole.
    """

    @F.pandas_udf("array<int>")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = word_table(model_file)
        for texts in batches:
            ids = [i for k in range(0, len(texts), TEXTS) for i in table.encode(texts[k : k + TEXTS].tolist())]
            yield pd.Series(ids, dtype=object)
        table.words.clear()  # the worker may decode next, beside others that encode

    return ids_of(text)


def decode(ids: Column | str, model_file: str) -> Column:
    """The text that the library's ``decode`` makes of each id sequence; null and empty ones give ''."""

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = word_table(model_file).model
        for sequences in batches:
            yield pd.Series(["" if s is None else model.decode(s.tolist()) for s in sequences], dtype=object)

    return text_of(ids)


def round_trip(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and the text ``decoded`` from them, as by both functions above; other columns are left out.

    One Python worker does both and hands rows on in small slices, so its memory doesn't hold the ids of
    a whole batch.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def both(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = word_table(model_file)
        for batch in batches:
            for k in range(0, len(batch), TEXTS):
                part = batch.iloc[k : k + TEXTS]
                ids = table.encode(part.text.tolist())
                yield pd.DataFrame({"doc_id": part.doc_id.to_numpy(), "ids": ids, "decoded": [table.model.decode(i.tolist()) for i in ids]})
        table.words.clear()

    return docs.mapInPandas(both, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
