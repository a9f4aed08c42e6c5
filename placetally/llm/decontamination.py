"""Detect and remove benchmark contamination using a word-level generalised suffix automaton."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from placetally.functions import let
from placetally.llm.tasks import (
    map_texts,
    packed,
    share,
    unpack_rows,
    unique_column_name,
    utf8,
    with_struct_fields,
)
from placetally.llm.words import split_words, word_bounds
from placetally.operators.joins import null_safe_join
from placetally.sources.storage import Scratch

_MATCH_SCHEMA = """n_words long, longest_match long, item_ids array<string>,
    spans array<struct<first_word long, end_word long, start long, end long>>"""


class SuffixAutomaton:
    """Accepts every contiguous word sequence in any benchmark item. State 0 represents the empty sequence.

    Each state represents the sequences that share the same end positions in the items. ``_link`` holds each state's
    suffix link, and ``_length`` holds the length of its longest sequence.
    """

    def __init__(self, items: Iterable[tuple[str, Sequence[bytes]]], window: int):
        self._window = window
        self._next: list[dict[bytes, int]] = [{}]
        self._link, self._length = [-1], [0]
        items = list(items)
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._windows = self._index_windows(items)

    def _add_state(self, length: int, link: int, transitions: dict[bytes, int]) -> int:
        self._length.append(length)
        self._link.append(link)
        self._next.append(transitions)
        return len(self._next) - 1

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._next[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state(self._length[state] + 1, 0, {})
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self._next[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            self._length[state] + 1, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _index_windows(self, items: list[tuple[str, Sequence[bytes]]]) -> list[tuple]:
        """For each state, return the windows that are suffixes of its longest sequence, as (length, item ids)."""
        ids_by_state = defaultdict(set)
        for item_id, words in items:
            state, size = 0, min(self._window, len(words))
            for count, word in enumerate(words, 1):
                state = self._next[state][word]
                while self._length[self._link[state]] >= size:
                    state = self._link[state]
                if count >= size:
                    ids_by_state[state].add(item_id)
        windows, interned = [()] * len(self._next), {}
        for state in sorted(range(1, len(windows)), key=self._length.__getitem__):
            direct = (
                (
                    (
                        min(self._window, self._length[state]),
                        frozenset(ids_by_state[state]),
                    ),
                )
                if state in ids_by_state
                else ()
            )
            state_windows = direct + windows[self._link[state]]
            windows[state] = interned.setdefault(state_windows, state_windows)
        return windows

    def match(
        self, words: Sequence[bytes]
    ) -> tuple[int, set[str], list[tuple[int, int]]]:
        """Return the longest match length, the ids of items with a matching window, and the word ranges covered."""
        transitions = self._next
        suffix_links = self._link
        lengths = self._length
        windows = self._windows
        state = length = longest = 0
        item_id_sets, ranges = set(), []
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            if state := transitions[state].get(word, 0):
                length += 1
                if length > longest:
                    longest = length
                for size, item_ids in windows[state]:
                    if size <= length:
                        item_id_sets.add(item_ids)
                        start = end - size
                        while ranges and ranges[-1][1] >= start:
                            start = min(start, ranges.pop()[0])
                        ranges.append((start, end))
        return longest, set().union(*item_id_sets), ranges


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    percent: int = 5,
    shard_bytes: int = 1_500_000,
) -> DataFrame:
    """Match each document's full ``text`` against a benchmark with ``item_id`` and ``text`` columns.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is an n-gram
    of ``window`` words from an item, or the entire item if it is shorter. Adds these columns:

    - ``n_words``, the word count, and ``longest_match``, the most consecutive words shared with a single item;
    - ``item_ids``, the sorted string ids of the items with a matching window;
    - ``spans``, the ranges covered by matching windows, as 0-based, end-exclusive word and UTF-8 byte offsets;
    - ``n_hit``, the word count of those spans, and ``contaminated``, true if ``n_hit`` is non-zero and at least
      ``percent`` percent of ``n_words``.

    Null texts have no words and never match, and an empty benchmark matches nothing. A null item id is treated as an
    empty string, and duplicate ids are reported once. An automaton uses about 100 times its items' size in memory, so
    the benchmark is hash-partitioned into shards of about ``shard_bytes``, each requiring one pass over the documents.
    A single shard needs no shuffle; with more, the rows are shuffled once to join the other shards' matches.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    match_col = unique_column_name(docs, "found")
    match_exprs = (
        _find_matches(docs, SuffixAutomaton(items, window))
        for items in _iter_benchmark_shards(benchmark, shard_bytes)
    )
    matches_df = with_struct_fields(
        _with_matches(docs, match_col, match_exprs), col(match_col)
    ).drop(match_col)
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= percent * col("n_words")
    )
    return matches_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Drop documents flagged by ``find_contamination`` and remove the matched spans from the rest.

    The columns are preserved. Texts with no matched spans, including nulls, are unchanged.
    """
    matches_df = find_contamination(
        docs.select("text", packed(docs)), benchmark, **match_options
    )
    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", octet_length("text").cast("long"))

    def extract_unmatched_segments(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    clean_text = array_join(let(utf8(col("text")), extract_unmatched_segments), "")
    return unpack_rows(
        matches_df.filter(~col("contaminated")),
        when(col("n_hit") > 0, clean_text).otherwise(col("text")),
    )


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Yield shards of deduplicated items as (id, words) pairs. Only a single-item shard can exceed ``shard_bytes``."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items_df = benchmark.select(item_id, utf8(col("text")).alias("text")).distinct()
    size_expr = F.sum(octet_length("item_id") + octet_length("text"))
    pending_shards = [(0, 1)]
    while pending_shards:
        remainder, modulus = pending_shards.pop()
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(modulus)) == remainder
        )
        n_items, total_bytes = shard_df.agg(F.count("*"), size_expr).first()
        if n_items > 1 and total_bytes > shard_bytes:
            n_splits = math.ceil(1.1 * total_bytes / shard_bytes)
            pending_shards += [
                (remainder + i * modulus, modulus * n_splits) for i in range(n_splits)
            ]
        elif n_items or modulus == 1:
            yield [
                (item.item_id, split_words(bytes(item.text)))
                for item in shard_df.collect()
            ]


def _find_matches(docs: DataFrame, automaton: SuffixAutomaton) -> Column:
    shared_automaton = share(docs.sparkSession, automaton)

    def match_text(text: bytes) -> tuple:
        words = split_words(text)
        longest, item_ids, ranges = shared_automaton.value.match(words)
        bounds = word_bounds(text) if ranges else None
        spans = [
            (start, end, bounds.item(start, 0), bounds.item(end - 1, 1))
            for start, end in ranges
        ]
        return len(words), longest, sorted(item_ids), spans

    return map_texts(
        col("text"), lambda texts: list(map(match_text, texts)), _MATCH_SCHEMA
    )


def _with_matches(
    docs: DataFrame, match_col: str, match_exprs: Iterator[Column]
) -> DataFrame:
    """Add the merged matches of all shards. Shards after the first persist matches by text hash, without the text."""
    text = utf8(col("text"))
    text_hash = struct(
        xxhash64(text).alias("high"), xxhash64(lit(1), text).alias("low")
    )
    join_key = unique_column_name(docs, "text_hash")
    others_col = unique_column_name(docs, "others")
    matches_df = docs.withColumn(match_col, next(match_exprs))
    shard_dfs = [
        Scratch(docs.sparkSession).keep(
            docs.select(text_hash.alias(join_key), expr.alias(match_col))
        )
        for expr in match_exprs
    ]
    if not shard_dfs:
        return matches_df
    other_matches_df = (
        reduce(DataFrame.union, shard_dfs)
        .groupBy(join_key)
        .agg(collect_set(match_col).alias(others_col))
    )
    joined_df = null_safe_join(
        matches_df.withColumn(join_key, text_hash), other_matches_df, [join_key], "left"
    )
    return joined_df.withColumn(
        match_col, aggregate(others_col, match_col, _merge_matches)
    ).drop(join_key, others_col)


def _merge_matches(one: Column, other: Column) -> Column:
    """Combine two shards' matches for the same text, merging adjacent or overlapping spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        merged_span = last_span.withField("end_word", span.end_word).withField(
            "end", span.end
        )
        return (
            when(span.end_word <= last_span.end_word, acc)
            .when(
                span.first_word <= last_span.end_word,
                array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span),
            )
            .otherwise(array_append(acc, span))
        )

    return struct(
        one.n_words.alias("n_words"),
        greatest(one.longest_match, other.longest_match).alias("longest_match"),
        sort_array(array_union(one.item_ids, other.item_ids)).alias("item_ids"),
        aggregate(
            sort_array(concat(one.spans, other.spans)),
            F.slice(one.spans, 1, 0),
            merge_span,
        ).alias("spans"),
    )
