"""Tests for k-NN quality scoring: reference scores, held-out labels and edge cases. Low-quality text is synthetic."""

import zlib
from random import Random

import numpy as np
import pytest

from placetally.llm import queries
from placetally.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    term_weights,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import collect_rows, table


def _make_labels_df(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


def _text(seed: int, num_words: int = 30) -> str:
    return (" " if seed % 2 else "$$$ ").join(generate_words(Random(seed), num_words))


def test_batched_scores_match_exact_knn_weighted_vote():
    rng = np.random.default_rng(18)
    texts = [_text(seed).encode() for seed in range(700)]
    model = QualityModel.from_terms(
        np.array([*map(term_weights, texts[:100])]), rng.random(100), 16
    )
    expected = []
    for text in texts[100:]:
        embedding = term_weights(text).astype(np.float64) @ model.projection
        nearest = sorted(
            zip(model.examples @ embedding / np.linalg.norm(embedding), model.labels)
        )[-5:]
        votes = [
            (1, model.labels.mean()),
            *((cosine / (1.01 - cosine) ** 2, label) for cosine, label in nearest),
        ]
        expected.append(
            sum(weight * label for weight, label in votes)
            / sum(weight for weight, _ in votes)
        )
    assert model.scores(texts[100:], 5) == pytest.approx(expected, abs=1e-4)


def test_scores_edge_case_long_and_duplicate_rows_with_capped_training_sample(spark):
    rows = [
        *((seed, _text(seed)) for seed in range(100)),
        (101, _text(101, 200_000)),
        (102, _text(102, 200_000)),
    ]
    docs = with_extra_columns(
        documents(
            spark, [*rows, *rows[:9], *((None, text) for text in EDGE_CASE_TEXTS)]
        ),
        "score",
        "label",
    )
    labels = [*((seed, seed % 2) for seed in range(80)), (None, 1), (90, None), (91, 7)]
    labels += [(unmatched_id, 0) for unmatched_id in range(-500, 0)]
    model = fit_quality_model(docs, _make_labels_df(spark, labels * 2), max_examples=40)
    scored = collect_rows(score_quality(docs, model), "doc_id", "text", "score")
    assert (
        len(model.labels) == 40
        and len(scored) == docs.count()
        and all(0 <= row[2] <= 1 for row in scored)
    )
    assert all(
        round(score) == doc_id % 2 for doc_id, _, score in scored if doc_id is not None
    )
    assert {score for _, text, score in scored if not text} == {model.labels.mean()}


def test_duplicates_with_conflicting_labels_count_once_with_mean_label(spark):
    docs = documents(spark, enumerate(["same words"] * 4))
    model = fit_quality_model(docs, _make_labels_df(spark, enumerate([1, 1, 1, 0])))
    assert (
        collect_rows(score_quality(docs, model), "score")
        == [(pytest.approx(0.75),)] * 4
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, "words")])
    model = fit_quality_model(docs, _make_labels_df(spark, []))
    assert collect_rows(score_quality(docs, model)) == [(1, "words", 0.5)]
    assert score_quality(documents(spark, []), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    true_labels = dict(read_sample_rows(medium_dir, "labels", "doc_id", "quality"))
    held_out = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    flipped = [
        (doc_id, 1 - quality if doc_id in held_out else quality)
        for doc_id, quality in true_labels.items()
    ]
    _make_labels_df(spark, flipped).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    predicted = dict(
        collect_rows(
            queries.quality_scores(spark, str(tmp_path)).filter("held_out"),
            "doc_id",
            "predicted",
        )
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predicted[doc_id] == quality
                    for doc_id in held_out
                    if true_labels[doc_id] == quality
                ]
            )
            >= 0.95
        )
