"""Tests for the suffix automaton and benchmark decontamination against brute-force n-gram matching."""

from difflib import SequenceMatcher
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placetally.llm import queries
from placetally.llm.decontamination import (
    SuffixAutomaton,
    decontaminate,
    find_contamination,
)
from placetally.sources.storage import Scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    plain_words,
    generate_words,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows, table

WORDS_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def _make_benchmark_df(spark, rows):
    return table(spark, "item_id long, text string", rows)


def _brute_force_overlap(
    words: list, items: list[tuple], window: int
) -> tuple[int, set, set]:
    item_ids, hit_positions = set(), set()
    for item_id, item in items:
        size = min(window, len(item))
        ngrams = [item[i : i + size] for i in range(len(item) - size + 1) if size]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in ngrams
        ):
            item_ids.add(item_id)
            hit_positions.update(range(start, start + size))
    match_lengths = (
        SequenceMatcher(None, words, item, autojunk=False).find_longest_match().size
        for _, item in items
    )
    return max(match_lengths, default=0), item_ids, hit_positions


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(st.lists(WORDS_STRATEGY, max_size=5), WORDS_STRATEGY, st.integers(1, 6))
def test_suffix_automaton_matches_brute_force(texts, words, window):
    items = [(str(i), text) for i, text in enumerate(texts)]
    longest, item_ids, spans = SuffixAutomaton(items, window).match(words)
    hits = [pos for start, end in spans for pos in range(start, end)]
    assert (longest, item_ids, set(hits)) == _brute_force_overlap(
        words, items, window
    ) and hits == sorted(set(hits))


@pytest.mark.parametrize("shard_bytes", [10**6, 60])
def test_edge_case_rows_match_brute_force_regardless_of_shard_count(spark, shard_bytes):
    rng = Random(6)

    def make_text(num_words: int) -> str:
        return " ".join(rng.choices(["A", "b,", "é", "É", "(7)"], k=num_words))

    items = [
        (9, make_text(12)),
        (10, make_text(12)),
        (10, make_text(9)),
        (None, "b 7"),
        (3, None),
        (4, "..."),
        (5, "x"),
        (5, "x"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(make_text(rng.randrange(40)) for _ in range(80)),
    ]
    docs_df = with_extra_columns(
        documents(spark, ((None, text) for text in texts)), "found", "spans", "N_HIT"
    )
    result_df = find_contamination(
        docs_df,
        _make_benchmark_df(spark, items),
        window=3,
        percent=50,
        shard_bytes=shard_bytes,
    )

    expected = []
    item_words = [(str(item_id or ""), plain_words(text)) for item_id, text in items]
    for words in map(plain_words, texts):
        longest, item_ids, hits = _brute_force_overlap(words, item_words, 3)
        expected.append(
            (
                "found",
                len(words),
                longest,
                sorted(item_ids),
                len(hits),
                0 < len(words) <= 2 * len(hits),
            )
        )
    assert_same_rows(
        result_df.select(
            "found", "n_words", "longest_match", "item_ids", "n_hit", "contaminated"
        ),
        expected,
    )


def test_removes_13_gram_matches_and_drops_documents_at_5_percent_overlap(spark):
    rng = Random(7)
    item_words = generate_words(rng, 30)
    filler = " ".join(generate_words(rng, 247))
    passage = " ".join(item_words[5:18])
    texts = {
        "twelve words": " ".join(item_words[:12]),
        "a twentieth": f"{passage.upper()}. {filler}",
        "just under": f"Ünï: {passage}! {filler}",
        "very long": f"{passage} {'ä filler ' * 200_000}{passage}",
        "null": None,
    }
    docs_df = table(spark, "n_hit string, text string", texts.items())
    actual = dict(
        collect_rows(
            decontaminate(
                docs_df, _make_benchmark_df(spark, [(1, " ".join(item_words))])
            )
        )
    )
    del texts["a twentieth"]
    assert actual == texts | {
        "just under": f"Ünï: ! {filler}",
        "very long": f" {'ä filler ' * 200_000}",
    }


def test_sharded_benchmark_does_not_materialize_corpus_text(spark, monkeypatch):
    rng = Random(29)
    stored_schemas = []
    original_keep = Scratch.keep
    items = [" ".join(generate_words(rng, 13)) for _ in range(3)]
    filler = " ".join(generate_words(rng, 900))

    def spy_keep(scratch, df):
        stored_schemas.append(df.schema.simpleString())
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    rows = [(1, f" {filler} ".join(items)), (2, items[1]), (3, None), (3, None)]
    extra_cols = ("others", "text_hash")
    docs_df = with_extra_columns(documents(spark, rows), *extra_cols)
    benchmark_df = _make_benchmark_df(spark, enumerate(items))
    expected = [(1, f" {filler} " * 2), *rows[2:]]
    assert_same_rows(
        decontaminate(docs_df, benchmark_df, shard_bytes=100),
        [(*row, *extra_cols) for row in expected],
    )
    assert len(stored_schemas) == 2 and not any(
        "text:" in schema for schema in stored_schemas
    )


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "some words")])
    benchmark_df = _make_benchmark_df(spark, [(1, "some")])
    assert collect_rows(decontaminate(docs_df, _make_benchmark_df(spark, []))) == [
        (1, "some words")
    ]
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []


def test_sample_corpus_overlap_matches_reference_sql(spark, small_dir):
    assert_matches_corpus_sql(
        queries.benchmark_overlap(spark, small_dir),
        small_dir,
        queries.BENCHMARK_OVERLAP_SQL,
    )
