"""Byte-level BPE tokenization using dynamic programming over prefixes.

Two tokens are compatible if BPE encodes their concatenated bytes as the same two tokens. A token sequence is a valid
BPE encoding if and only if every adjacent pair is compatible, so exactly one of the tokens that end a prefix is
compatible with the last token of the preceding prefix. A table of these last tokens holds the encoding of every
prefix and can be built from left to right without backtracking.
"""

import base64
import math
import sys
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct, udf

from placetally.llm.tasks import map_texts, share, utf8, with_struct_fields

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_TOKENS = 1 << 20

# Longer pieces are too rare to benefit from vectorization, so they are encoded individually.
_MAX_VECTORIZED_BYTES = 96

# Code points assigned as letters and numbers after Unicode 16, the version tiktoken uses for splitting.
_NEWER_UNICODE_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
    323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
_NONCHARACTER_CODE_POINT = 0xFFFF


class Vocabulary:
    """Tokens indexed by rank, with their merge rules. Raises ``ValueError`` if the ranks are not valid BPE ranks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if max(ranks.values()) >= MAX_TOKENS:
            raise ValueError(f"ranks must be below {MAX_TOKENS}")
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        self.longest = max(map(len, ranks))
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        known_ranks = {token: rank for token, rank in ranks.items() if len(token) == 1}
        for token in sorted(ranks, key=ranks.get):
            self.tokens[rank := ranks[token]] = token
            if len(token) > 1:
                splits = (
                    (known_ranks.get(token[:i]), known_ranks.get(token[i:]))
                    for i in range(1, len(token))
                )
                merge_pair = next(
                    (
                        pair
                        for pair in splits
                        if None not in pair and self.stay_apart(*pair)
                    ),
                    None,
                )
                if merge_pair is None:
                    raise ValueError(
                        f"no merge of lower ranks makes the token {token!r}"
                    )
                known_ranks[token] = self.merges[merge_pair] = rank
                self.halves[rank] = merge_pair

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a local file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            pairs = (line.split() for line in rank_file if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "finder"}

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as the same two tokens.

        Undoes their merges in reverse order. At each step, the two sub-tokens at the boundary must not have a merge
        that would apply before either is consumed by another merge. Rank ties go to the leftmost merge.
        """
        halves = self.halves
        merges = self.merges
        rank_limit = math.inf
        while merges.get((left, right), rank_limit) >= rank_limit:
            if left in halves and (left > right or right not in halves):
                rank_limit, left = left, halves[left][1]
            elif right in halves:
                rank_limit, right = right + 1, halves[right][0]
            else:
                return True
        return False

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that matches tokens as (rank, length) in Latin-1 text, ordered by end offset."""
        automaton = ahocorasick.Automaton()
        for rank, token in enumerate(self.tokens):
            if token:
                automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        automaton.make_automaton()
        return automaton


class PrefixTable:
    """Stores the last token of every prefix of one piece of text."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self._data = bytearray()
        self._last: list[int] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Append bytes without recomputing existing entries."""
        last_tokens = self._last
        is_compatible = self._vocabulary.stay_apart
        context = self._data[-self._vocabulary.longest :]
        next_end = len(context)
        for end, (token, length) in self._vocabulary.finder.iter(
            (context + data).decode("latin-1")
        ):
            if end == next_end and (
                length > next_end or is_compatible(last_tokens[-length], token)
            ):
                last_tokens.append(token)
                next_end += 1
        self._data += data

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Replace a byte range, reusing the old tail once old and new entries match for the maximum token length."""
        tail = self._data[end:]
        tail_tokens = self._last[end:]
        chunk_size = self._vocabulary.longest
        del self._data[start:], self._last[start:]
        self.append(data)
        for chunk_end in range(chunk_size, len(tail) + chunk_size, chunk_size):
            self.append(tail[chunk_end - chunk_size : chunk_end])
            if (
                self._last[-chunk_size:]
                == tail_tokens[chunk_end - chunk_size : chunk_end]
            ):
                self._data += tail[chunk_end:]
                self._last += tail_tokens[chunk_end:]
                return

    def ids(self) -> list[int]:
        """Return the token ids of the full input by traversing the table backwards."""
        ids, end = [], len(self._last)
        while end:
            ids.append(self._last[end - 1])
            end -= len(self._vocabulary.tokens[ids[-1]])
        return ids[::-1]


class _PrefixTableBuilder:
    """Builds prefix tables for a batch of short pieces using vectorized operations."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = [token or b"" for token in vocabulary.tokens]
        ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self._sizes = np.array([len(token) for token in tokens])
        self._halves = np.array(
            [vocabulary.halves.get(rank, (-1, -1)) for rank in range(len(tokens))]
        )
        self._pairs = pd.Index(
            [left * MAX_TOKENS + right for left, right in vocabulary.merges]
        )
        self._pair_ranks = np.array([*vocabulary.merges.values(), MAX_TOKENS])
        suffix_ranks = (
            (ranks[token[i:]] for i in range(1, len(token)) if token[i:] in ranks)
            for token in tokens
        )
        self._next_suffix = np.array(
            [next(candidates, -1) for candidates in suffix_ranks]
        )
        # Trie of reversed tokens. Each node is keyed by its parent's 1-based id and its own byte.
        suffixes = dict.fromkeys(
            token[i:] for token in tokens for i in range(len(token))
        )
        node_ids = {suffix: node_id for node_id, suffix in enumerate(suffixes, 1)}
        self._nodes = pd.Index(
            [node_ids.get(suffix[1:], 0) * 256 + suffix[0] for suffix in suffixes]
        )
        self._node_ranks = np.array(
            [*(ranks.get(suffix, -1) for suffix in suffixes), -1]
        )

    def _longest_tokens(self, data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the longest token ending at each byte, given each byte's offset within its piece."""
        longest = np.empty(len(data), np.int64)
        ends = np.arange(len(data))
        nodes = np.full(len(data), -1)
        depth = 0
        while len(ends):
            nodes = self._nodes.get_indexer((nodes + 1) * 256 + data[ends - depth])
            is_token = self._node_ranks[nodes] >= 0
            longest[ends[is_token]] = self._node_ranks[nodes[is_token]]
            active = (nodes >= 0) & (byte_offsets[ends] > depth)
            ends = ends[active]
            nodes = nodes[active]
            depth = depth + 1
        return longest

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Vectorized ``Vocabulary.stay_apart``, evaluated once per distinct pair."""
        pair_indices, pairs = pd.factorize(left_ids * MAX_TOKENS + right_ids)
        is_compatible = np.zeros(len(pairs), bool)
        pending = np.arange(len(pairs))
        rank_limit = MAX_TOKENS
        while len(pairs):
            left, right = np.divmod(pairs, MAX_TOKENS)
            left_part = self._halves[left, 1]
            right_part = self._halves[right, 0]
            is_compatible[pending] = (
                self._pair_ranks[self._pairs.get_indexer(pairs)] >= rank_limit
            )
            active = is_compatible[pending] & ((left_part >= 0) | (right_part >= 0))
            undo_left = (left_part >= 0) & ((left > right) | (right_part < 0))
            pairs = np.where(
                undo_left,
                left_part * MAX_TOKENS + right,
                left * MAX_TOKENS + right_part,
            )[active]
            pending = pending[active]
            rank_limit = np.where(undo_left, left, right + 1)[active]
        return is_compatible[pair_indices]

    def ids(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. Pieces must be non-empty."""
        data = np.frombuffer(b"".join(pieces.to_numpy(False)), np.uint8)
        lengths = pc.binary_length(pieces).to_numpy()
        starts = np.cumsum(lengths) - lengths
        byte_offsets = np.arange(len(data)) - np.repeat(starts, lengths)
        last_tokens = self._longest_tokens(data, byte_offsets)
        for length in range(2, lengths.max(initial=0) + 1):
            ends = starts[lengths >= length] + length - 1
            while len(ends := ends[self._sizes[last_tokens[ends]] < length]):
                ends = ends[
                    ~self._stay_apart(
                        last_tokens[ends - self._sizes[last_tokens[ends]]],
                        last_tokens[ends],
                    )
                ]
                last_tokens[ends] = self._next_suffix[last_tokens[ends]]
        is_token_end = np.zeros(len(data), bool)
        ends = starts + lengths - 1
        while len(ends):
            is_token_end[ends], sizes = True, self._sizes[last_tokens[ends]]
            ends = (ends - sizes)[sizes <= byte_offsets[ends]]
        list_offsets = np.r_[0, np.cumsum(is_token_end)[starts + lengths - 1]]
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), last_tokens[is_token_end].astype(np.int32)
        )


class _Encoder:
    """Pre-tokenizes texts into pieces and encodes each distinct piece once."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self.vocabulary = vocabulary
        self._filler = _PrefixTableBuilder(vocabulary)
        self._tokens = pa.array([*vocabulary.tokens, None], pa.binary())
        self._pattern = regex.compile(pattern)
        self._is_later = np.zeros(sys.maxunicode + 1, bool)
        for bounds in (
            span.split("-")
            for span in (_NEWER_UNICODE_LETTERS + _NEWER_UNICODE_NUMBERS).split()
        ):
            self._is_later[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = True

    def _split(self, text: str) -> list[str]:
        """Return the split pattern's matches, treating characters added after Unicode 16 as unassigned."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        if not (is_newer := self._is_later.take(code_points)).any():
            return self._pattern.findall(text, concurrent=False)
        masked = (
            np.where(is_newer, _NONCHARACTER_CODE_POINT, code_points)
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def encode_all(self, texts: Sequence[str]) -> pa.Array:
        split_texts = [self._split(text) for text in texts]
        pieces = (
            pa.array(list(chain.from_iterable(split_texts)), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        is_long = pc.binary_length(pieces.dictionary).to_numpy() > _MAX_VECTORIZED_BYTES
        long_ids = [
            PrefixTable(self.vocabulary, piece.as_py()).ids()
            for piece in pieces.dictionary.filter(is_long)
        ]
        short_ids = self._filler.ids(pieces.dictionary.filter(~is_long))
        remap = (
            np.where(is_long, len(short_ids) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        ids = pa.concat_arrays([short_ids, pa.array(long_ids, short_ids.type)]).take(
            remap[pieces.indices.to_numpy()]
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.cumsum([0, *map(len, split_texts)])), ids.values
        )

    def decode_all(self, batch: pa.Array) -> pa.Array:
        ids = batch.values.fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < len(self._tokens)), ids, len(self._tokens) - 1)
        )
        return pc.if_else(
            batch.is_valid(),
            pc.binary_join(pa.ListArray.from_arrays(batch.offsets, tokens), b""),
            None,
        )

    def encode(self, text: str) -> list[int]:
        tables = (
            PrefixTable(self.vocabulary, piece.encode()) for piece in self._split(text)
        )
        return [token for table in tables for token in table.ids()]

    def edit(
        self, text: str, ids: Sequence[int], start: int, end: int, replacement: str
    ) -> tuple[str, np.ndarray]:
        """Apply an edit, re-encoding only between the nearest unedited boundaries (a space after non-whitespace)."""
        before = regex.search(r"(?r)\S ", text, endpos=start)
        after = regex.search(r"\S ", text, pos=end)
        low = before.start() + 1 if before else 0
        high = after.start() + 1 if after else len(text)
        token_ends = np.cumsum([len(self.vocabulary.tokens[token]) for token in ids])
        head, tail = np.searchsorted(
            token_ends,
            [len(text[:low].encode()), len(text[:high].encode())],
            side="right",
        )
        new_ids = self.encode(text[low:start] + replacement + text[end:high])
        return text[:start] + replacement + text[end:], np.array(
            [*ids[:head], *new_ids, *ids[tail:]], np.int32
        )


class Tokenizer:
    """Encodes, edits and decodes DataFrame text columns without a shuffle. Special tokens are not supported."""

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
    ):
        self._encoder = share(spark, _Encoder(vocabulary, pattern))

    def ids_of(self, text: Column) -> Column:
        """Return the token ids of a text column, encoding each match of the split pattern independently.

        Null or empty text yields an empty array. Invalid UTF-8 bytes are replaced with U+FFFD. Letters and numbers
        are classified according to Unicode 16.
        """

        def encode_all(texts: list[bytes]) -> pa.Array:
            return self._encoder.value.encode_all(
                [text.decode(errors="replace") for text in texts]
            )

        return map_texts(text, encode_all, "array<int>")

    def decode_batch(self, batch: pa.Array) -> pa.Array:
        """Decode id lists to bytes inside a task. A list that is null or has a null or unknown id decodes to null."""
        return self._encoder.value.decode_all(batch)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add a ``token_ids`` column by applying ``ids_of`` to ``text``."""
        return with_struct_fields(
            docs, struct(self.ids_of(col("text")).alias("token_ids"))
        )

    def decode(self, docs: DataFrame) -> DataFrame:
        """Add a ``decoded`` column by applying ``decode_batch`` to ``token_ids``."""

        def decode_all(batch: pa.Array) -> pa.Array:
            return self.decode_batch(batch)

        return with_struct_fields(
            docs, struct(arrow_udf(decode_all, "binary")("token_ids").alias("decoded"))
        )

    def edit(self, docs: DataFrame) -> DataFrame:
        """Replace the 0-based code point range [``edit_start``, ``edit_end``) with ``replacement``.

        Updates ``text`` and ``token_ids``, re-encoding only the words near the edit. The ids must come from
        ``encode``. A null offset means the end of the text, so two null offsets append. Other offsets are clamped to
        the text bounds, and the end is clamped to at least the start. A null text or replacement is treated as empty,
        and null ids are computed from the text. The split pattern must start a new piece at any space that follows
        non-whitespace, as the default does.
        """
        encoder = self._encoder

        def edit_row(
            data: bytes,
            ids: list | None,
            start: int | None,
            end: int | None,
            replacement: bytes,
        ) -> tuple:
            text = data.decode(errors="replace")
            start, end = (
                len(text) if offset is None else min(max(offset, 0), len(text))
                for offset in (start, end)
            )
            ids = encoder.value.encode(text) if ids is None else ids
            return encoder.value.edit(
                text, ids, start, max(start, end), replacement.decode(errors="replace")
            )

        edit_udf = udf(edit_row, "text string, token_ids array<int>", useArrow=True)
        udf_args = (
            utf8(col("text")),
            "token_ids",
            "edit_start",
            "edit_end",
            utf8(col("replacement")),
        )
        return with_struct_fields(docs, edit_udf(*udf_args))
