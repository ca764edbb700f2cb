"""Tests for byte-level BPE, using tiktoken as the reference and encode/decode round trips."""

import base64
import os
import pickle
import random
import sys
import weakref
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import bpe
from sluiceway.llm.bpe import (
    DEFAULT_RANK_FILE,
    SPLIT_PATTERN,
    Vocabulary,
    decode_ids,
    encode_texts,
)
from sluiceway.llm.perfect_hash import PerfectHash
from tests.llm.corpus import numbered, make_edge_case_rows, make_texts_df
from tests.support import table

EDGE_CASE_TEXTS = [
    "<|endoftext|>",
    "I'LL  we'll\t\n\n  x ",
    "a" * 20_001,
    " " * 999,
    "ab" * 999,
    "\x1c\x1f \x85\xa0 1²3",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, database=None)
@given(st.sets(st.binary(max_size=6), min_size=1, max_size=200))
def test_hash_is_perfect_and_minimal(keys):
    assert sorted(map(PerfectHash(list(keys)).slot, keys)) == list(range(len(keys)))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab e's\n1é"), min_size=1, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_every_code_point(
    vocabulary, expected_ids
):
    """The ``'s`` suffix is one token after a letter or number; otherwise its apostrophe is split off."""
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in batch)
        for batch in batched(code_points, 64)
    ]
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, encoded)
        if ids != expected_ids(text)
    ] == []


def test_full_cache_and_chunked_encoding_do_not_change_ids(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 2)
    monkeypatch.setattr(bpe, "_PIECES_AT_ONCE", 4)
    text = "qzx wqv qzx jjk zzq wqv"
    assert vocabulary.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_used_vocabulary_is_picklable_and_freed_immediately(vocabulary):
    ids = vocabulary.encode(pa.array(["qzx wqv"]))
    unpickled = pickle.loads(pickle.dumps(vocabulary))
    assert unpickled.encode(pa.array(["qzx wqv"])) == ids
    weak_ref = weakref.ref(unpickled)
    del unpickled
    assert weak_ref() is None


def test_exact_token_matches_even_if_unreachable_by_merges():
    small_vocabulary = Vocabulary(
        {bytes([value]): value for value in range(256)} | {b"abc": 256}
    )
    assert (
        small_vocabulary.piece_ids(b"abc"),
        small_vocabulary.piece_ids(b"abcd"),
    ) == ([256], list(b"abcd"))


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    rows = numbered(EDGE_CASE_TEXTS) + make_edge_case_rows(random.Random(12))
    result = (
        decode_ids(encode_texts(make_texts_df(spark, rows), vocabulary), vocabulary)
        .toArrow()
        .to_pylist()
    )
    assert len(result) == len(rows)
    for row in result:
        assert row["token_ids"] == expected_ids(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_unknown_ids_decode_to_null(spark, vocabulary):
    df = table(
        spark,
        "token_ids array<int>",
        [([64, 65],), (None,), ([64, None],), ([-1],), ([50_256],)],
    )
    assert [row.decoded for row in decode_ids(df, vocabulary).collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
    ]
