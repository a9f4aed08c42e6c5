"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

If a notice is split into k + 1 seeds, at least one still matches exactly after k edits. A single Aho-Corasick pass
finds all exact seed matches, and bounded edit-distance matching runs only on the surrounding text.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    length,
    lit,
    sort_array,
    transform,
)

from placetally.llm.tasks import map_texts, share, with_struct_fields
from placetally.llm.words import split_words, word_bounds

MAX_NOTICE_CHARS = 1_000_000

_SCAN_RESULT_SCHEMA = """n_words long,
    notices array<struct<first_word long, label string, phrase string, edits int, start long, end long>>"""


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, with the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Names of three common licenses, matched exactly.
LICENSE_NAMES = (
    Notice("mit", "MIT License"),
    Notice("apache", "Apache License"),
    Notice("gpl", "General Public License"),
)
# Well-known notice phrases. Short ones require an exact match, as one edit can turn them into another license.
NOTICES = (
    *LICENSE_NAMES,
    Notice("mit", "under the MIT License", 1),
    Notice("mit", "Released under the MIT License", 2),
    Notice("mit", "Permission is hereby granted, free of charge", 3),
    Notice("apache", "Apache License, Version 2.0", 2),
    Notice("apache", "Licensed under the Apache License", 3),
    Notice("gpl", "GNU General Public License", 3),
    Notice("lgpl", "Lesser General Public License", 2),
    Notice("agpl", "Affero General Public License", 2),
    Notice("gfdl", "GNU Free Documentation License", 2),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("epl", "Eclipse Public License", 2),
    Notice("bsd", "BSD License"),
    Notice("bsd", "Redistribution and use in source and binary forms", 3),
    Notice(
        "isc", "Permission to use, copy, modify, and/or distribute this software", 2
    ),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 3
    ),
    Notice("cc", "Creative Commons Attribution", 2),
    Notice("cc0", "CC0 1.0"),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Attribution-ShareAlike", 2),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Attribution-NonCommercial", 2),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-nd", "Attribution-NoDerivatives", 2),
    Notice("all-rights-reserved", "All rights reserved", 2),
)


def _normalize_text(text: bytes) -> str:
    return b" ".join(split_words(text)).decode(errors="replace")


class _NoticeScanner:
    """Finds license notices in normalized text (words joined by single spaces)."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = list(
            dict.fromkeys(
                Notice(n.label, _normalize_text(n.phrase.encode()), n.max_edits)
                for n in notices
            )
        )
        self._patterns = []
        seeds = defaultdict(list)
        for notice_idx, notice in enumerate(self._notices):
            phrase, n_seeds = notice.phrase, notice.max_edits + 1
            if not 0 < n_seeds <= len(phrase):
                raise ValueError(
                    f"the notice for {notice.label} must be longer than its number of edits"
                )
            fuzzy_patterns = (
                rf"(?<![^ ])(?:{regex.escape(phrase)}){{e<={edits}}}(?![^ ])"
                for edits in range(n_seeds)
            )
            self._patterns.append(
                [regex.compile(pattern) for pattern in fuzzy_patterns]
            )
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seeds[phrase[start:end]].append((notice_idx, end))
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def _candidates(self, text: str) -> list[tuple[int, int]]:
        """Return candidate (notice index, start offset) pairs from seed matches, restricted to word starts."""
        candidates = set()
        for last_char_idx, occurrences in self._seeds.iter(text):
            for notice_idx, seed_end in occurrences:
                expected_start = last_char_idx + 1 - seed_end
                max_edits = self._notices[notice_idx].max_edits
                starts = range(
                    max(0, expected_start - max_edits),
                    min(len(text), expected_start + max_edits + 1),
                )
                candidates.update(
                    (notice_idx, start)
                    for start in starts
                    if start == 0 or text[start - 1] == " "
                )
        return sorted(candidates)

    def _verified(self, text: str) -> Iterator[tuple[Notice, int, int, int]]:
        """Return (notice, edits, start, end) for each match, preferring fewer edits where a notice's matches overlap."""
        matches_by_notice = defaultdict(list)
        for notice_idx, start in self._candidates(text):
            if not self._patterns[notice_idx][-1].match(text, start):
                continue
            attempts = enumerate(
                pattern.match(text, start) for pattern in self._patterns[notice_idx]
            )
            edits, end = next(
                (edits, match.end()) for edits, match in attempts if match
            )
            matches = matches_by_notice[self._notices[notice_idx]]
            if not matches or matches[-1][2] <= start or edits == matches[-1][0] == 0:
                matches.append((edits, start, end))
            elif edits < matches[-1][0]:
                matches[-1] = edits, start, end
        return (
            (notice, *match)
            for notice, matches in matches_by_notice.items()
            for match in matches
        )

    def scan(self, data: bytes) -> tuple[int, list[tuple]]:
        text, results = _normalize_text(data), []
        if matches := list(self._verified(text)):
            bounds = word_bounds(data)
            word_ends = np.cumsum([len(word) + 1 for word in text.split(" ")])
            for notice, edits, start, end in matches:
                first_word, last_word = np.searchsorted(
                    word_ends, [start, end], side="right"
                ).tolist()
                results.append(
                    (
                        first_word,
                        notice.label,
                        notice.phrase,
                        edits,
                        bounds.item(first_word, 0),
                        bounds.item(last_word, 1),
                    )
                )
        return text.count(" ") + bool(text), sorted(results)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan each full ``text`` for license notices, ignoring ASCII case and punctuation, and add these columns:

    - ``n_words``: the number of words, defined as runs of ASCII letters, digits and non-ASCII characters.
    - ``notices``: whole-word matches in text order, each with a zero-based ``first_word``, ``label``, normalized
      ``phrase``, number of ``edits``, and ``start`` and ``end`` UTF-8 byte offsets.
    - ``labels``: the distinct matched labels, sorted.
    - ``score``: the similarity of the best match, computed as 1 - edits / phrase length.

    Matches of different notices may overlap. Null or unmatched texts get no labels and a score of 0.
    """
    if not 0 < sum(len(notice.phrase) for notice in notices) <= MAX_NOTICE_CHARS:
        raise ValueError(
            f"the notices must have from 1 to {MAX_NOTICE_CHARS} characters in all"
        )
    scanner = share(docs.sparkSession, _NoticeScanner(notices))
    scanned_df = with_struct_fields(
        docs,
        map_texts(
            col("text"),
            lambda texts: list(map(scanner.value.scan, texts)),
            _SCAN_RESULT_SCHEMA,
        ),
    )
    best_score = array_max(
        transform("notices", lambda match: 1 - match.edits / length(match.phrase))
    )
    labels = sort_array(array_distinct("notices.label"))
    return scanned_df.withColumns(
        {"labels": labels, "score": coalesce(best_score, lit(0.0))}
    )
