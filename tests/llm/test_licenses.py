"""Tests for seed-based license matching against brute-force edit distance. The misspelt notices are synthetic."""

from random import Random

import pytest

from placetally.llm import queries
from placetally.llm.licenses import LICENSE_NAMES, Notice, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows


def _edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_seed_search_has_no_false_negatives_and_reports_closest_match(spark):
    rng = Random(16)
    notice = Notice("free", "free to use and share", 3)
    texts = []
    for _ in range(400):
        chars = list(notice.phrase)
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "e", " ", "é"])
        texts.append(
            rng.choice(["", "it is ", "f "])
            + "".join(chars)
            + rng.choice(["", " e", " for all"])
        )
    for text, matches in collect_rows(
        scan_licenses(documents(spark, enumerate(texts)), [notice]), "text", "notices"
    ):
        words = plain_words(text)
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_edits = min(_edit_distance(ngram, notice.phrase) for ngram in ngrams)
        assert min((match["edits"] for match in matches), default=None) == (
            min_edits if min_edits <= 3 else None
        ), text
        for match in matches:
            matched_text = " ".join(
                plain_words(text.encode()[match["start"] : match["end"]].decode())
            )
            assert _edit_distance(matched_text, notice.phrase) == match["edits"]


def test_labels_and_scores_for_exact_misspelt_and_near_miss_notices(spark):
    expected = {
        "The MIT-License.": (["mit"], 1.0),
        "Mozila Public Licence": (["mpl"], 1 - 2 / 22),
        "GNU Lesser General\nPublic License": (["gpl", "lgpl"], 1.0),
        "All rigths reserved": (["all-rights-reserved"], 1 - 2 / 19),
        "Submit license forms; mit licenses; MİT LICENSE": ([], 0.0),
        "word " * 300_000 + "CC BY-NC": (["cc-by-nc"], 1.0),
    }
    expected |= dict.fromkeys(EDGE_CASE_TEXTS, ([], 0.0))
    docs_df = with_extra_columns(
        documents(spark, [(None, text) for text in expected] * 2),
        "labels",
        "notices",
        "score",
    )
    scanned_df = scan_licenses(docs_df).select("text", "labels", "score")
    assert_same_rows(
        scanned_df, [(text, *result) for text, result in expected.items()] * 2
    )


def test_handles_empty_input_and_rejects_invalid_notices(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    for notices in ([], [Notice("x", "ab", 2)], [Notice("x", "...")]):
        with pytest.raises(ValueError):
            scan_licenses(documents(spark, []), notices)


def test_base_columns_count_all_license_name_occurrences(spark, medium_dir, tmp_path):
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    rows += enumerate(
        [
            *EDGE_CASE_TEXTS,
            "mit license mit_license é Apache  LICENSE; general public license mit",
        ],
        10**6,
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    names = [(name.label, plain_words(name.phrase)) for name in LICENSE_NAMES]
    for doc_id, text in rows:
        words = plain_words(text)
        matches = {
            i: label
            for label, name in names
            for i in range(len(words))
            if words[i : i + len(name)] == name
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    result_df = queries.license_notices(spark, str(tmp_path))
    assert_same_rows(result_df.drop("labels", "score"), expected)
    assert all(
        {*base_labels.split(",")} <= {*labels.split(","), ""}
        for base_labels, labels in collect_rows(result_df, "base_labels", "labels")
    )
