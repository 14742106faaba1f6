import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lexitally.llm.piece_tokens import decode, encode, round_trip
from lexitally.llm.token_counts import MergeTable, count_tokens

from .conftest import ODD_TEXTS

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES, WORDS = f"{FOLDER}/piece_bpe_32k.model", f"{FOLDER}/word_bpe_49k.json"


def test_piece_ids_and_round_trip_equal_the_library(odd_docs):
    model = SentencePieceProcessor(model_file=PIECES)
    coded = odd_docs.select("doc_id", encode("text", PIECES).alias("ids"))
    got = {r.doc_id: r for r in coded.select("*", decode("ids", PIECES).alias("back")).collect()}
    for i, text in enumerate(ODD_TEXTS):
        want = model.encode(text or "")
        assert got[i].ids == want, text
        assert got[i].back == model.decode(want)
    both = round_trip(odd_docs, PIECES).collect()
    assert {r.doc_id: (r.ids, r.decoded) for r in both} == {i: (r.ids, r.back) for i, r in got.items()}


def test_token_counts_equal_the_library(odd_docs):
    library = Tokenizer.from_file(WORDS)
    got = {r.doc_id: r.n for r in odd_docs.select("doc_id", count_tokens("text", WORDS).alias("n")).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert got[i] == len(library.encode(text or "", add_special_tokens=False).ids), text


def test_overlapping_pairs_merge_from_the_left():
    library = Tokenizer.from_file(WORDS)
    texts = ["a" * n for n in range(1, 40)] + ["hahahaha", "!!!!!!!", "....,,,..."]
    assert MergeTable(WORDS).count(texts) == [len(library.encode(t).ids) for t in texts]


def test_letters_of_all_scripts_count_as_in_the_library():
    library = Tokenizer.from_file(WORDS)
    texts = [f"a{chr(c)}b" for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [hex(ord(t[1])) for t, got, n in zip(texts, MergeTable(WORDS).count(texts), want) if got != n] == []


def test_a_vocabulary_without_word_ends_is_refused():
    with pytest.raises(ValueError):
        MergeTable(f"{FOLDER}/byte_bpe_50k.json")


def test_empty_tables(odd_docs):
    none = odd_docs.where("false")
    assert none.select(encode("text", PIECES)).count() == 0
    assert none.select(count_tokens("text", WORDS)).count() == 0
