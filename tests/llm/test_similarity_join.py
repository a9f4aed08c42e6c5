"""Tests for the filtered Jaccard similarity join, compared with a brute-force all-pairs join."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from placetally.llm import queries, similarity_join
from placetally.llm.similarity_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    generate_words,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows


def _brute_force_clusters(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = (text or "").encode().lower().split()
        width = config.shingle_words
        return {
            tuple(words[pos : pos + width])
            for pos in range(max(1, len(words) - width + 1))
            if words
        }

    shingle_sets, labels = [get_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    degrees = Counter()
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= config.percent * len(left | right):
            degrees.update((i, j))
            if labels[i] != labels[j]:
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    ids = {
        label: [row[0] for row, row_label in zip(rows, labels) if row_label == label]
        for label in labels
    }
    min_ids = {
        label: min(set(members) - {None}, default=None)
        for label, members in ids.items()
    }
    return [
        (rows[n][0], len(shingle_sets[n]), min_ids[label], len(ids[label]), degrees[n])
        for n, label in enumerate(labels)
    ]


def _apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.choice(
            [[], ["the"], generate_words(rng, 1)]
        )
    return words


@pytest.mark.parametrize(
    "width, percent, every_link",
    [(3, 90, False), (5, 80, False), (3, 85, True), (1, 40, False), (2, 100, True)],
)
def test_components_match_brute_force_for_clusters_chains_and_edge_cases(
    spark, width, percent, every_link
):
    rng = Random(12)
    texts = []
    config = SimilarityConfig(width, percent)
    for length in (2, 6, 20, 60, 150, 150):
        variants = [generate_words(rng, length)]
        for _ in range(40):
            variants.append(
                _apply_random_edits(rng, rng.choice(variants), rng.randrange(4))
            )
        texts += variants
    chain = generate_words(rng, 200)
    texts += [chain[start : start + 45] for start in range(0, 150, 2)]
    texts += [rng.choices("abc", k=rng.randrange(1, 30)) for _ in range(60)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X\t\n",
        "éè İı ß \U0001f600 漢字",
    ]
    rows = list(zip(rng.sample(range(-100, 1000), len(texts)), texts))
    rows += [*rows[:5], (None, texts[100]), (None, "alone"), (rows[0][0], texts[200])]

    members = jaccard_join(
        documents(spark, rows), config, every_link=every_link
    ).members
    expected = [
        row if every_link else row[:-1] for row in _brute_force_clusters(rows, config)
    ]
    assert_same_rows(members.drop("row_key", "is_first", "first_id"), expected)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = Random(13)
    short = generate_words(rng, 12)
    long = generate_words(rng, 120_000)
    texts = [
        short,
        short[:11],
        short[2:],
        long,
        long[:-9],
        long[:100_000] + generate_words(rng, 20_000),
    ]
    joined = jaccard_join(
        documents(spark, enumerate(map(" ".join, texts))), SimilarityConfig(3, 90)
    )
    assert dict(collect_rows(joined.members, "doc_id", "component_id")) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 3,
        5: 5,
    }
    assert_same_rows(joined.links, [(0, 1, 0.9), (3, 4, 119_989 / 119_998)])


@pytest.mark.parametrize("words", [300, 50], ids=["all link", "most just fail to"])
def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch, words):
    pair_counts = []
    original_verify = similarity_join._verified
    base = generate_words(Random(14), words)
    texts = [
        " ".join([*base[: n % words], f"own{n}", *base[n % words + 1 :]])
        for n in range(600)
    ]

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(similarity_join, "_verified", count_and_verify)
    rows = list(enumerate([*texts, *texts[:50]]))
    members = jaccard_join(documents(spark, rows)).members.select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_same_rows(
        members, [row[:3] for row in _brute_force_clusters(rows, SimilarityConfig())]
    )
    assert sum(pair_counts) < 5 * len(texts)


def test_splitting_skewed_buckets_into_blocks_preserves_all_links(spark, monkeypatch):
    rng, texts = Random(28), []
    base = generate_words(rng, 150)
    variants = generate_words(rng, 12)
    for variant_indices in combinations(range(12), 2):
        replacements = {10 * n + 10: variants[n] for n in variant_indices}
        texts.append(
            " ".join(replacements.get(pos, word) for pos, word in enumerate(base))
        )
    monkeypatch.setattr(similarity_join, "_BLOCK_SETS", 2)
    members = jaccard_join(documents(spark, enumerate(texts)), every_link=True).members
    assert_same_rows(
        members.drop("row_key", "is_first", "first_id"),
        _brute_force_clusters([*enumerate(texts)], SimilarityConfig()),
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(generate_words(Random(15), 60))
    extra_columns = ("row_key", "set_id", "is_first")
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, "other"),
        (9, None),
        (10, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(documents(spark, rows), *extra_columns)
    )
    assert_same_rows(
        deduplicated_df, [(*row, *extra_columns) for row in (rows[1], *rows[4:])]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, small_dir):
    assert_matches_corpus_sql(
        queries.similar_documents(spark, small_dir),
        small_dir,
        queries.SIMILAR_DOCUMENTS_SQL,
    )
