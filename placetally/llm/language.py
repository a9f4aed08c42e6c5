"""Language identification with a small byte-level convolutional neural network."""

from collections.abc import Sequence

import numpy as np
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    lit,
    pmod,
    substring,
    xxhash64,
)

from placetally.llm.tasks import (
    map_texts,
    packed,
    share,
    unpack_rows,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_WINDOW = 128
_KERNEL_WIDTHS = (2, 3, 5)
_EMBEDDING_DIM = 8
_BATCH_SIZE = 64
_EXCERPT_CHARS = 1_024
_LETTER = r"\p{L}"


class ByteCNN:
    """Text classifier with byte embeddings, convolutions of several widths, global max pooling and a softmax head."""

    def __init__(
        self, languages: Sequence[str], filters: int, rng: np.random.Generator
    ):
        def init_weights(rows: int, columns: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (rows, columns)).astype(np.float32)

        self.languages = list(languages)
        self.embedding = init_weights(256, _EMBEDDING_DIM, 0.5)
        self.filters = [
            init_weights(
                width * _EMBEDDING_DIM, filters, (width * _EMBEDDING_DIM) ** -0.5
            )
            for width in _KERNEL_WIDTHS
        ]
        self.thresholds = init_weights(1, filters * len(_KERNEL_WIDTHS), 0)
        self.head = init_weights(filters * len(_KERNEL_WIDTHS), len(languages), 0.1)
        self.bias = init_weights(1, len(languages), 0)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.thresholds, self.head, self.bias]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Compute a (position, window, filter) feature map per width. This axis order avoids copies in matmul and pooling."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        return [
            sliding_window_view(embedded, len(kernel), 1)[:, ::_EMBEDDING_DIM].swapaxes(
                0, 1
            )
            @ kernel
            for kernel in self.filters
        ]

    def _classify(
        self, feature_maps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
            - self.thresholds,
            0,
        )
        logits = features @ self.head + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each byte window."""
        batches = (
            windows[start : start + _BATCH_SIZE]
            for start in range(0, len(windows), _BATCH_SIZE)
        )
        return np.vstack(
            [self._classify(self._responses(batch))[1] for batch in batches]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each array in ``parameters``."""
        feature_maps = self._responses(windows)
        rows = np.arange(len(windows))
        features, logits_grad = self._classify(feature_maps)
        logits_grad[rows, labels] -= 1
        logits_grad /= len(windows)
        pooled_grad = logits_grad @ self.head.T * (features > 0)
        embedding_grad = np.zeros_like(self.embedding)
        filter_grads = []
        for width, kernel, feature_map, grad in zip(
            _KERNEL_WIDTHS,
            self.filters,
            feature_maps,
            np.hsplit(pooled_grad, len(_KERNEL_WIDTHS)),
        ):
            argmax_ngrams = windows[
                rows[:, None, None],
                feature_map.argmax(axis=0)[:, :, None] + np.arange(width),
            ]
            filter_grads.append(
                np.einsum("bf,bfwe->wef", grad, self.embedding[argmax_ngrams]).reshape(
                    kernel.shape
                )
            )
            np.add.at(
                embedding_grad,
                argmax_ngrams,
                grad[:, :, None, None] * kernel.T.reshape(-1, width, _EMBEDDING_DIM),
            )
        return [
            embedding_grad,
            *filter_grads,
            -pooled_grad.sum(axis=0),
            features.T @ logits_grad,
            logits_grad.sum(axis=0),
        ]

    def train(
        self,
        texts: Sequence[bytes],
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train with Adam on random text crops, including short ones because a text's last window is rarely full."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.parameters] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(texts), size=_BATCH_SIZE)
            lengths = np.minimum(
                rng.integers(6, _WINDOW * 3 // 2, size=_BATCH_SIZE), _WINDOW
            )
            starts = rng.integers(
                np.maximum([len(texts[i]) for i in batch_indices] - lengths, 0) + 1
            )
            crops = [
                texts[i][start : start + length]
                for i, start, length in zip(batch_indices, starts, lengths)
            ]
            learning_rate = (
                0.02
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            grads = self.gradients(_windows(crops)[0], labels[batch_indices])
            for param, grad, first_moment, second_moment in zip(
                self.parameters, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad * grad - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)

    def predict(self, texts: Sequence[bytes]) -> list[tuple[str, float]]:
        """Predict each text's language and score by averaging its window probabilities, weighted by unpadded length."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        decoded = [text.decode(errors="replace") for text in texts]
        letter_pattern = regex.compile(_LETTER)
        windows, text_offsets, window_lengths = _windows(
            [_normalize_text(text) for text in decoded]
        )
        weighted_sums = np.add.reduceat(
            self.probabilities(windows) * window_lengths[:, None], text_offsets
        )
        scores = weighted_sums.max(axis=1) / weighted_sums.sum(axis=1)
        return [
            (
                (self.languages[lang_idx], score)
                if letter_pattern.search(text)
                else (UNDETERMINED, 0.0)
            )
            for text, lang_idx, score in zip(
                decoded, weighted_sums.argmax(axis=1), scores.tolist()
            )
        ]


def _normalize_text(text: str) -> bytes:
    return f" {text.lower()}".encode()


def _windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return space-padded byte windows, the index of each text's first window, and each window's unpadded length."""
    lengths = np.array([len(text) for text in texts])
    window_counts = -(-lengths // _WINDOW)
    padded = b"".join(
        text.ljust(count * _WINDOW)
        for text, count in zip(texts, window_counts.tolist())
    )
    ends = np.cumsum(window_counts)
    window_lengths = np.full(window_counts.sum(), _WINDOW)
    window_lengths[ends - 1] = lengths - (window_counts - 1) * _WINDOW
    return (
        np.frombuffer(padded, np.uint8).reshape(-1, _WINDOW),
        ends - window_counts,
        window_lengths,
    )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    max_examples: int = 8_000,
    filters: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> ByteCNN:
    """Train a language classifier on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Training uses up to ``max_examples`` distinct excerpts of up to 1,024 characters, sampled by text hash and roughly
    balanced across languages. ``filters`` is the number of filters per kernel width; increase it for many languages.
    """
    valid_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    ).select("text", "lang")
    counts_by_lang = dict(
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    rng = np.random.default_rng(seed)
    model = ByteCNN(sorted(counts_by_lang), filters, rng)
    if counts_by_lang:
        text_hash = xxhash64("text", lit(seed))
        stratum_size = create_map(
            *(lit(value) for pair in counts_by_lang.items() for value in pair)
        )[col("lang")]
        start = (
            pmod(text_hash, greatest(lit(1), F.length("text") - _EXCERPT_CHARS + 1)) + 1
        )
        excerpt = substring("text", start, _EXCERPT_CHARS)
        approx_rank = (text_hash / 2.0**64 + 0.5) * stratum_size
        candidates_df = valid_df.select(
            approx_rank.alias("place"), "lang", excerpt.alias("excerpt")
        )
        candidates_df = candidates_df.filter(
            col("place") <= max(16, max_examples / len(counts_by_lang))
        ).distinct()
        sample = (
            candidates_df.orderBy(*candidates_df.columns).limit(max_examples).collect()
        )
        labels = np.array([model.languages.index(row.lang) for row in sample])
        model.train(
            [_normalize_text(row.excerpt) for row in sample], labels, steps, rng
        )
    return model


def identify_language(docs: DataFrame, model: ByteCNN) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its mean probability over the full ``text``, ``score``.

    Mixed-language texts score lower. Texts that are null or have no letters get ``und`` and 0, as do all texts if
    the model had no training data. Ties resolve to the language that sorts first.
    """
    broadcast_model = share(docs.sparkSession, model)
    prediction = map_texts(
        col("text"),
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(docs, prediction)


def filter_by_language(
    docs: DataFrame,
    model: ByteCNN,
    *,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all languages the model was trained on. A model with no training data cannot classify
    text, so every row that contains a letter is kept unless ``languages`` is given.
    """
    if languages is None and not model.languages:
        return docs.filter(col("text").rlike(_LETTER))
    predictions_df = identify_language(docs.select("text", packed(docs)), model)
    allowed_langs = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    return unpack_rows(
        predictions_df.filter(
            col("lang_pred").isin(allowed_langs) & (col("score") >= min_score)
        ),
        col("text"),
    )
