"""Test that tree-reduced BPE encoding matches tiktoken and that decoding restores the original text."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import weakref
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from rxledger.llm.byte_pairs import SPLIT_PATTERN, BoundedCache, Tokenizer, Vocabulary
from rxledger.llm.queries import VOCABULARY_FILE, token_round_trip
from tests.llm.corpus import make_documents_df, with_clashing_columns

VOCABULARY = Vocabulary.from_file(
    str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
)


def build_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


REFERENCE_ENCODING = build_tiktoken_encoding(VOCABULARY)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    strategies.text(
        strategies.characters(exclude_categories=["Cn", "Cs"])
        | strategies.sampled_from(" '\n\x1cstl")
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(text):
    ids = VOCABULARY.encode(text)
    assert ids.tolist() == REFERENCE_ENCODING.encode_ordinary(text)
    assert VOCABULARY.decode(ids) == text.encode()


@pytest.mark.parametrize("unit", ["a", " ", "the", "=-", "語", "9"])
def test_encodes_very_long_pretoken(unit):
    text = unit * 20_001
    assert VOCABULARY.encode(text).tolist() == REFERENCE_ENCODING.encode_ordinary(text)
    assert VOCABULARY.decode(VOCABULARY.encode(text)) == text.encode()


def test_cascading_boundary_merge_does_not_hang():
    text = "a" * 300_001
    assert VOCABULARY.decode(VOCABULARY.encode(text)) == text.encode()


@pytest.mark.parametrize("seed", range(10))
def test_join_matches_tiktoken_at_every_split_with_random_ranks(seed):
    """With a two-letter alphabet and shuffled ranks, one merge can affect distant tokens."""
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(80)}
    )
    rng.shuffle(merged_tokens)
    vocabulary = Vocabulary(
        {
            token: rank
            for rank, token in enumerate(
                [*(bytes([n]) for n in range(256)), *merged_tokens]
            )
        }
    )
    text = bytes(rng.choices(b"ab", k=150))
    expected = tuple(build_tiktoken_encoding(vocabulary).encode_ordinary(text.decode()))
    for split_pos in range(len(text) + 1):
        assert (
            vocabulary.join(
                vocabulary.encode_bytes(text[:split_pos]),
                vocabulary.encode_bytes(text[split_pos:]),
            )
            == expected
        )


def test_cache_stays_within_its_capacity():
    cache = BoundedCache(VOCABULARY.encode_bytes, 2)
    keys = [b"a", b"b", b"c", b"a", b"z" * 99]
    assert [cache[key] for key in keys] == [
        VOCABULARY.encode_bytes(key) for key in keys
    ]
    assert set(cache) == {b"a", b"c"}


def test_caches_do_not_keep_vocabulary_alive():
    vocabulary = Vocabulary(VOCABULARY.ranks)
    vocabulary.encode("something to remember")
    vocabulary_ref = weakref.ref(vocabulary)
    del vocabulary
    assert vocabulary_ref() is None


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        Vocabulary({b"a": 0})


def test_handles_edge_case_rows_and_empty_input(spark):
    tokenizer = Tokenizer(spark, VOCABULARY)
    texts = [None, "", "<|endoftext|> é", "twice", "twice", "word " * 400_000]
    documents_df = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    encoded_df = documents_df.select(tokenizer.encode("text").alias("ids"))
    expected = [
        (REFERENCE_ENCODING.encode_ordinary(text or ""), (text or "").encode())
        for text in texts
    ]
    assert encoded_df.select("ids", tokenizer.decode("ids")).collect() == expected
    assert (
        make_documents_df(spark, []).select(tokenizer.round_trip("text")).collect()
        == []
    )


def test_decodes_null_and_unknown_ids(spark):
    token_id = VOCABULARY.ranks[b"a"]
    ids_df = spark.createDataFrame(
        [(None,), ([token_id, None, -1, 10**6],)], "ids array<int>"
    )
    decoded_df = ids_df.select(
        Tokenizer(spark, VOCABULARY).decode("ids").cast("string")
    )
    assert decoded_df.collect() == [("",), ("a" + "�" * 3,)]


def test_round_trip_digests_match_reference_end_to_end(spark, small):
    expected = []
    for row in pq.read_table(f"{small}/documents.parquet").to_pylist():
        ids = REFERENCE_ENCODING.encode_ordinary(row["text"] or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (row["text"] or "").encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(token_round_trip(spark, small).collect()) == sorted(expected)
