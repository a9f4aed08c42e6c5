"""Word tokenization and shingling for UTF-8 text."""

from collections.abc import Sequence

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing ASCII letters only."""
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()


def word_bounds(text: bytes) -> np.ndarray:
    """Return one row of start and end byte offsets for each word from ``split_words``."""
    in_word = (
        np.frombuffer(text.translate(_BYTE_NORMALIZATION_TABLE), np.uint8) != _SPACE
    )
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return sorted, distinct 64-bit hashes of ``width``-word shingles. Shorter non-empty input forms one shingle."""
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(1, len(word_hashes) - width + 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        shingles = (
            shingles * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
        )
    shingles = np.sort(shingles)
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]
