"""Tests for byte-level BPE against a naive reference implementation and tiktoken."""

import hashlib
import os
import struct
import sys
from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from placetally.llm import queries
from placetally.llm.bpe import SPLIT_PATTERN, PrefixTable, Tokenizer, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows, table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
REPETITIVE_CHUNKS_STRATEGY = st.lists(
    st.sampled_from(
        [b"a", b"aa", b"ab", b" ", b"=" * 40, b"the", b"ing", b"\x00", b"\xc3"]
    )
)
PIECES_STRATEGY = st.binary(max_size=40) | REPETITIVE_CHUNKS_STRATEGY.map(b"".join)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_rank_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    )


@pytest.fixture(scope="module")
def ranks(vocabulary) -> dict[bytes, int]:
    return {token: rank for rank, token in enumerate(vocabulary.tokens)}


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer(spark, vocabulary) -> Tokenizer:
    return Tokenizer(spark, vocabulary)


def _reference_bpe_encode(ranks: dict[bytes, int], data: bytes) -> list[int]:
    tokens = [bytes([byte]) for byte in data]
    while merges := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(tokens)) if a + b in ranks
    ]:
        i = min(merges)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return [ranks[token] for token in tokens]


@settings(deadline=None, database=None, derandomize=True)
@given(parts=st.lists(PIECES_STRATEGY, max_size=4))
def test_incremental_append_matches_reference_encoding(vocabulary, ranks, parts):
    prefix_table = PrefixTable(vocabulary)
    for count, part in enumerate(parts, 1):
        prefix_table.append(part)
        assert prefix_table.ids() == _reference_bpe_encode(
            ranks, b"".join(parts[:count])
        )


def test_replace_matches_reference_encoding(vocabulary, ranks):
    rng = Random(1)
    data = bytes(rng.choices(b"aeinrst=", k=600)) + b"=" * 300
    prefix_table = PrefixTable(vocabulary, data)
    for _ in range(25):
        start = rng.randrange(len(data) + 1)
        end = min(len(data), start + rng.randrange(6))
        replacement = bytes(rng.choices(b"aeth=", k=rng.randrange(6)))
        prefix_table.replace(start, end, replacement)
        data = data[:start] + replacement + data[end:]
        assert prefix_table.ids() == _reference_bpe_encode(ranks, data)


def test_replace_reencodes_only_nearby_bytes(vocabulary):
    prefix_table = PrefixTable(
        vocabulary, bytes(Random(2).choices(b"aeinrst", k=50_000))
    )
    with patch.object(vocabulary, "stay_apart", wraps=vocabulary.stay_apart) as spy:
        prefix_table.replace(100, 105, b"new")
    assert 0 < spy.call_count < 1_000


@pytest.mark.parametrize(
    "broken, problem",
    [({b"a": 0}, "256 bytes"), (BYTE_RANKS | {b"abc": 256}, "no merge")],
)
def test_vocabulary_rejects_invalid_ranks(broken, problem):
    with pytest.raises(ValueError, match=problem):
        Vocabulary(broken)


def test_edge_case_long_and_duplicate_texts_match_tiktoken_and_round_trip(
    spark, tokenizer, expected_ids
):
    rng = Random(3)
    random_texts = [
        "".join(rng.choices("ab 'sé漢1\n\t. \U0001f600", k=60)) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        "<|endoftext|>",
        "z" * 20_000,
        "many words here, " * 100_000,
    ]
    docs_df = with_extra_columns(
        documents(spark, ((None, text) for text in texts)),
        "Token_Ids",
        "decoded",
        "odd.`name",
    )
    result_df = tokenizer.decode(tokenizer.encode(docs_df))
    assert result_df.columns == ["doc_id", "text", "odd.`name", "token_ids", "decoded"]
    assert collect_rows(result_df, "token_ids", "decoded") == [
        (expected_ids(t or ""), (t or "").encode()) for t in texts
    ]


def test_repeated_characters_and_random_token_pairs_match_tiktoken(
    spark, vocabulary, tokenizer, expected_ids
):
    rng = Random(22)
    words = [token.decode(errors="ignore") for token in vocabulary.tokens]
    texts = [
        " ".join(char * length for length in range(1, 140)) for char in "a=-.*0\né"
    ]
    texts += [
        "\n".join(words),
        "\n".join(word + rng.choice(words).strip() for word in words),
    ]
    encoded_df = tokenizer.encode(documents(spark, enumerate(texts)))
    assert collect_rows(encoded_df, "token_ids") == [
        (expected_ids(text),) for text in texts
    ]


def test_invalid_utf8_encodes_as_replacement_character(spark, tokenizer, expected_ids):
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_rows(tokenizer.encode(docs_df), "token_ids") == [
        (expected_ids("a\ufffdb"),)
    ]


def test_decode_returns_null_for_null_array_or_invalid_id(spark, tokenizer, ranks):
    id_lists = [
        None,
        [],
        [ranks[b"a"]],
        [ranks[b"a"], None],
        [-1],
        [len(ranks)],
        [10**9],
    ]
    decoded_df = tokenizer.decode(table(spark, "token_ids array<int>", zip(id_lists)))
    assert [value for (value,) in collect_rows(decoded_df, "decoded")] == [
        None,
        b"",
        b"a",
        None,
        None,
        None,
        None,
    ]


def test_edit_matches_full_reencoding(spark, tokenizer, expected_ids):
    rng = Random(4)
    cases = [
        ("it", None, None, "'s", "it's"),
        (None, 5, 2, "a", "a"),
        ("a b c", -3, 2, None, "b c"),
    ]
    for _ in range(500):
        text, replacement = (
            "".join(rng.choices("the  's\né1.", k=rng.randrange(size)))
            for size in (40, 5)
        )
        start, end = sorted(rng.choices(range(len(text) + 1), k=2))
        cases.append(
            (text, start, end, replacement, text[:start] + replacement + text[end:])
        )
    schema = "text string, edit_start int, edit_end int, replacement string, token_ids array<int>"
    rows = [(*case[:4], case[0] and expected_ids(case[0]) or None) for case in cases]
    edited_df = tokenizer.edit(table(spark, schema, rows))
    assert collect_rows(edited_df, "text", "token_ids") == [
        (case[4], expected_ids(case[4])) for case in cases
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []


def test_sample_corpus_digests_match_tiktoken(spark, small_dir, expected_ids):
    expected = []
    for doc_id, text in read_sample_rows(small_dir, "documents", "doc_id", "text"):
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.token_digests(spark, small_dir), expected)


def test_pretokenization_matches_tiktoken_for_all_unicode_letters_and_numbers(
    spark, tokenizer, expected_ids
):
    alnum_chars = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # "'s" is kept together as a contraction only after a letter or a number.
    texts = [
        "'s".join(alnum_chars[i : i + 5_000]) + "'s"
        for i in range(0, len(alnum_chars), 5_000)
    ]
    encoded_rows = collect_rows(
        tokenizer.encode(table(spark, "text string", zip(texts))), "text", "token_ids"
    )
    assert [list(ids) == expected_ids(text) for text, ids in encoded_rows] == [
        True
    ] * len(texts)
