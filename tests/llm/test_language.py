"""Tests for ByteCNN gradients, held-out accuracy and edge cases. The toy languages defined here are synthetic."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from placetally.llm import queries
from placetally.llm.language import (
    ByteCNN,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import collect_rows, table

SYLLABLES = {
    "ka": ["ka", "ri", "to", " "],
    "ak": ["ak", "ir", "ot", " "],
    "rare": ["щи", "да", " "],
}


def _text(lang: str, num_syllables: int, seed: int = 0) -> str:
    return "".join(Random(seed).choices(SYLLABLES[lang], k=num_syllables))


@pytest.fixture(scope="module")
def network(spark) -> ByteCNN:
    class_sizes = {"ka": 3_000, "ak": 100, "rare": 2}
    rows = [
        (_text(lang, 80, seed), lang)
        for lang, size in class_sizes.items()
        for seed in range(1, size + 1)
    ]
    rows += [
        *[rows[0]] * 2_000,
        (None, "void"),
        ("123", "digits"),
        ("unlabelled", None),
    ]
    return fit_language_model(
        table(spark, "text string, lang string", rows), max_examples=120, steps=200
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(17)
    model = ByteCNN("abc", 3, rng)
    model.embedding = model.embedding.astype(np.float64)
    windows = rng.integers(256, size=(4, 12), dtype=np.uint8)
    labels = np.array([0, 1, 2, 0])

    def compute_loss() -> float:
        return -np.log(model.probabilities(windows)[range(4), labels]).mean()

    for param, grad in zip(model.parameters, model.gradients(windows, labels)):
        initial_param = param.copy()
        initial_loss = compute_loss()
        param += 1e-5 * rng.normal(size=param.shape)
        assert compute_loss() - initial_loss == pytest.approx(
            ((param - initial_param) * grad).sum(), rel=0.01
        )
        param[...] = initial_param


def test_learns_rare_languages_and_byte_order_from_small_sample(spark, network):
    docs_df = table(
        spark,
        "lang string, text string",
        ((lang, _text(lang, 50).upper()) for lang in SYLLABLES),
    )
    assert network.languages == sorted(SYLLABLES)
    assert all(
        lang == pred
        for lang, pred in collect_rows(
            identify_language(docs_df, network), "lang", "lang_pred"
        )
    )


def test_mixed_text_predicts_dominant_language_with_lower_score(spark, network):
    mixed_df = documents(spark, [(1, _text("ka", 200_000) + _text("ak", 600_000))])
    assert collect_rows(identify_language(mixed_df, network), "lang_pred", "score") == [
        ("ak", pytest.approx(0.75, abs=0.02))
    ]


def test_only_texts_without_letters_are_undetermined(spark, network):
    docs_df = with_extra_columns(
        documents(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "\U0001f600 ²"] * 2]
        ),
        "score",
    )
    for text, lang, score in collect_rows(
        identify_language(docs_df, network), "text", "lang_pred", "score"
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_filter_returns_matching_rows_unchanged(spark, network):
    mixed_text = _text("ka", 2_000) + _text("ak", 2_000) + _text("rare", 1_200)
    texts = [_text("ka", 99), _text("ak", 99), None, "42", mixed_text]
    docs_df = with_extra_columns(documents(spark, enumerate(texts)), "score")
    assert collect_rows(filter_by_language(docs_df, network)) == [
        (0, texts[0], "score"),
        (1, texts[1], "score"),
    ]
    assert collect_rows(
        filter_by_language(docs_df, network, languages=["ak"]), "doc_id"
    ) == [(1,)]


def test_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = table(
        spark,
        "text string, lang string",
        [(text, None) for text in ("words", "words", "42", "", None)],
    )
    untrained_model = fit_language_model(docs_df)
    assert (
        collect_rows(filter_by_language(docs_df, untrained_model))
        == [("words", None)] * 2
    )
    assert (
        filter_by_language(docs_df, untrained_model, languages=["ka"]).collect() == []
    )


def test_learns_languages_with_only_duplicate_examples(spark):
    docs_df = table(
        spark,
        "text string, lang string",
        [(_text(lang, 80), lang) for lang in SYLLABLES] * 2_000,
    )
    predictions_df = identify_language(
        docs_df.distinct(), fit_language_model(docs_df, max_examples=50, steps=100)
    )
    assert all(
        lang == pred for lang, pred in collect_rows(predictions_df, "lang", "lang_pred")
    )


def test_empty_tables(spark, network):
    untrained_model = fit_language_model(table(spark, "text string, lang string", []))
    assert collect_rows(
        identify_language(documents(spark, [(1, "words")]), untrained_model)
    ) == [(1, "words", "und", 0.0)]
    assert identify_language(documents(spark, []), network).collect() == []


def test_predicts_held_out_documents_without_label_leakage(spark, medium_dir, tmp_path):
    true_labels = dict(read_sample_rows(medium_dir, "documents", "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    masked_lang = when(col("doc_id").isin(held_out_ids), "hidden").otherwise(
        col("lang")
    )
    docs_df = queries.read_table(spark, medium_dir, "documents").withColumn(
        "lang", masked_lang
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = dict(
        collect_rows(
            queries.document_languages(spark, str(tmp_path)).filter("held_out"),
            "doc_id",
            "lang_pred",
        )
    )
    assert sorted(predictions) == sorted(held_out_ids)
    assert (
        np.mean([lang == true_labels[doc_id] for doc_id, lang in predictions.items()])
        >= 0.98
    )
