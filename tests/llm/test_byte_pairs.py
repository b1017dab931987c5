"""The merge replay against an encoder that handles one piece after another."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationrain.llm.byte_pairs import Merges, decoded, encoded
from stationrain.llm.packing import RANKS, SPLIT, VOCABULARY


@pytest.fixture(scope="module")
def merges() -> Merges:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return Merges(file.read())


@pytest.fixture(scope="module")
def encoder(merges):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=merges.ids, special_tokens={})


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.binary(max_size=40), st.text("aehnst '", max_size=60).map(str.encode)), max_size=30))
def test_pieces_equal_single_encoding(merges, encoder, pieces):
    want = [encoder._core_bpe.encode_single_piece(p) if p else [] for p in pieces]
    assert merges.encode(pieces).to_pylist() == want


def test_texts_round_trip(spark, encoder):
    rng = random.Random(3)
    texts = [None, "", " ", "a", "<|endoftext|> it's", "ünï 日本語 😀\r\n\t x", "a" * 50_000, " " * 50_001 + "b",
             "".join(rng.choice("abcdefghij") for _ in range(30_000))]
    texts += [" ".join(rng.choice(["the", "There", "hashing", "12", "-", "\n\n", "naïve"]) for _ in range(rng.randint(1, 90)))
              for _ in range(1500)] * 2
    docs = spark.createDataFrame([(None if k == 3 else k, t, [k]) for k, t in enumerate(texts)],
                                 "doc_id long, text string, ids array<int>").repartition(2)
    folder = os.environ["TOKENIZER_DIR"]
    found = {r.doc_id: r for r in decoded(encoded(docs, folder), folder).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        row = found[None if k == 3 else k]
        assert row.ids == encoder.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()


def test_long_runs_of_blanks(merges):
    """A million blanks, which some encoders refuse, give the vocabulary's ids."""
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    text = " " * 1_000_000
    assert merges.encode([text.encode()]).to_pylist()[0] == vocabulary.encode(text).ids


def test_no_documents(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert decoded(encoded(docs, folder), folder).count() == 0
