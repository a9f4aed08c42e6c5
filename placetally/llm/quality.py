"""Text quality scoring by weighted k-nearest-neighbour voting over labelled examples in a latent semantic space."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from placetally.llm.tasks import map_texts, share, with_struct_fields
from placetally.llm.words import hash_words, shingle_set

# ASCII character classes. An extra class covers all other symbols; non-ASCII bytes count as lowercase letters.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,",
    "!?",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if byte > 127 or chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_WORD_BUCKETS = 508
# Words mostly indicate topic and language, so they are weighted lower than character-class trigrams.
_WORD_WEIGHT = 0.25
_REPEAT_WIDTHS = (2, 3, 5)
_NUM_FEATURES = _NUM_CHAR_CLASSES**3 + _WORD_BUCKETS + len(_REPEAT_WIDTHS) + 1
_BLOCK_ROWS = 512


def term_weights(text: bytes) -> np.ndarray:
    """Return square-root term frequencies of character-class trigrams, hashed words, and repetitions."""
    classes = np.frombuffer(
        (b"\n" + text + b"\n").translate(_BYTE_TO_CHAR_CLASS), np.uint8
    ).astype(np.int16)
    trigram_counts = np.bincount(
        (classes[:-2] * _NUM_CHAR_CLASSES + classes[1:-1]) * _NUM_CHAR_CLASSES
        + classes[2:],
        minlength=_NUM_CHAR_CLASSES**3,
    )
    words = hash_words(text.lower().split())
    word_counts = np.bincount(
        (words % np.uint64(_WORD_BUCKETS)).astype(np.intp), minlength=_WORD_BUCKETS
    )
    adjacent_repeats = np.count_nonzero(words[1:] == words[:-1])
    shingle_repeats = [
        max(0, len(words) - width + 1 - len(shingle_set(words, width)))
        for width in _REPEAT_WIDTHS
    ]
    word_freqs = np.concatenate(
        [word_counts * _WORD_WEIGHT, [adjacent_repeats, *shingle_repeats]]
    ) / max(1, len(words))
    return np.sqrt(
        np.concatenate([trigram_counts / max(1, len(text)), word_freqs]),
        dtype=np.float32,
    )


def _l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """A projection from term weights into the latent space, with the projected training examples and their labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def from_terms(
        cls, terms: np.ndarray, labels: np.ndarray, dimensions: int
    ) -> "QualityModel":
        """Weight terms by inverse document frequency, and keep the leading singular vectors."""
        idf = (
            np.log(
                (1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)),
                dtype=np.float32,
            )
            + 1
        )
        tfidf = _l2_normalize_rows(terms * idf)
        components = np.linalg.eigh(tfidf.T @ tfidf)[1][:, ::-1][
            :, : min(dimensions, len(terms))
        ]
        projection = idf[:, None] * components
        return cls(projection, _l2_normalize_rows(terms @ projection), labels)

    def scores(self, texts: Sequence[bytes], neighbours: int) -> list[float]:
        """Score texts in batches by weighted k-NN vote, using exact cosine similarity to all examples."""
        if not len(self.labels):
            return [0.5] * len(texts)
        scores, k = [], min(neighbours, len(self.labels))
        for start in range(0, len(texts), _BLOCK_ROWS):
            terms = np.array(
                [term_weights(text) for text in texts[start : start + _BLOCK_ROWS]]
            )
            cosines = _l2_normalize_rows(terms @ self.projection) @ self.examples.T
            thresholds = np.maximum(np.partition(cosines, -k)[:, -k, None], 1e-6)
            text_idx, example_idx = np.nonzero(cosines >= thresholds)
            # Weights rise steeply with cosine similarity, so a few close examples outweigh many distant ones.
            weights = cosines[text_idx, example_idx] / np.square(
                1.01 - cosines[text_idx, example_idx].astype(np.float64)
            )
            votes, weight_sums = (
                np.bincount(text_idx, w, len(terms))
                for w in (weights * self.labels[example_idx], weights)
            )
            scores += ((votes + self.labels.mean()) / (weight_sums + 1)).tolist()
        return scores


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 6_000,
    dimensions: int = 64,
) -> QualityModel:
    """Fit a model on the documents (``doc_id``, ``text``) for which ``labels`` has a ``quality`` of 0 or 1.

    At most ``max_examples`` documents are sampled by a hash of the id. Identical texts are deduplicated, and
    conflicting labels are averaged. Null ids and other label values are ignored.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    terms = map_texts(
        col("text"),
        lambda texts: [term_weights(text).tobytes() for text in texts],
        "binary",
    )
    deduped = (
        examples.select(terms.alias("terms"), "label")
        .groupBy("terms")
        .agg(avg("label").alias("label"))
    )
    sample = deduped.orderBy(xxhash64("terms")).limit(max_examples).collect()
    term_matrix = np.frombuffer(
        b"".join(row.terms for row in sample), np.float32
    ).reshape(-1, _NUM_FEATURES)
    return QualityModel.from_terms(
        term_matrix, np.array([row.label for row in sample]), dimensions
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, neighbours: int = 15
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full ``text``: the similarity-weighted mean label of its nearest examples.

    All examples tied with the k-th neighbour are included, and the global mean label acts as a weak prior. Null or
    empty texts therefore score that mean. A model with no examples returns 0.5.
    """
    if neighbours < 1:
        raise ValueError("a vote needs at least one neighbour")
    broadcast_model = share(docs.sparkSession, model)
    score = map_texts(
        col("text"),
        lambda texts: broadcast_model.value.scores(texts, neighbours),
        "double",
    )
    return with_struct_fields(docs, struct(score.alias("score")))
