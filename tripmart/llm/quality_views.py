"""Content and metadata feature views for document quality scoring, and the classifier trained on each view."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tripmart.llm.batches import RaggedArray, distinct, hash_words, mix64

# Bytes not listed here (symbols and control characters) form one additional class.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:?'\"()-",
    bytes(range(128, 256)),
)
NUM_BYTE_CLASSES = len(BYTE_CLASSES) + 1
BYTE_CLASS_LOOKUP = bytes(
    next(
        (i for i, byte_class in enumerate(BYTE_CLASSES) if byte in byte_class),
        NUM_BYTE_CLASSES - 1,
    )
    for byte in range(256)
)

WORD_BUCKET_BITS = 6
NUM_WORD_STATISTICS = 5
NUM_CONTENT_FEATURES = NUM_WORD_STATISTICS + NUM_BYTE_CLASSES**2 + 2**WORD_BUCKET_BITS
NUM_METADATA_FEATURES = 256

# Number of examples upcast to float64 at a time during fitting.
EXAMPLES_AT_ONCE = 256


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Compute repetition statistics, byte-class bigrams and a hashed bag of words for each full text.

    All features are ratios, square-rooted to give rare events more weight. A text with no words gets a zero vector.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    class_ids = np.frombuffer(
        text_bytes.values.tobytes().translate(BYTE_CLASS_LOOKUP), np.uint8
    )
    features = np.zeros((len(texts), NUM_CONTENT_FEATURES), np.float32)
    for row_index, (text_classes, word_hashes) in enumerate(
        zip(RaggedArray(class_ids, text_bytes.bounds), hash_words(texts, pc.utf8_lower))
    ):
        if len(word_hashes):
            bucket_counts = np.bincount(
                (word_hashes >> (64 - WORD_BUCKET_BITS)).view(np.int64),
                minlength=2**WORD_BUCKET_BITS,
            )
            trigram_hashes = (
                mix64(word_hashes[:-2]) + 3 * word_hashes[1:-1] + word_hashes[2:]
            )
            repetition_counts = (
                len(word_hashes) - len(distinct(word_hashes)),
                len(trigram_hashes) - len(distinct(trigram_hashes)),
                np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
                np.count_nonzero(word_hashes[2:] == word_hashes[:-2]),
                bucket_counts.max(),
            )
            transition_counts = np.bincount(
                text_classes[:-1] * NUM_BYTE_CLASSES + text_classes[1:],
                minlength=NUM_BYTE_CLASSES**2,
            )
            ratios = (
                np.divide(repetition_counts, len(word_hashes)),
                transition_counts / len(text_classes),
                bucket_counts / len(word_hashes),
            )
            features[row_index] = np.concatenate(ratios)
    return np.sqrt(features)


def metadata_feature_indices(documents: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value to a feature index. Numbers use half-step log2 bins, and null is its own category."""
    indices = []
    for name in columns:
        value = F.col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = F.floor(2 * F.log2(F.abs(value.cast("double")) + 1))
        indices.append(F.pmod(F.hash(F.lit(name), value), F.lit(NUM_METADATA_FEATURES)))
    return F.array(*indices).cast("array<int>")


def encode_metadata_features(indices: RaggedArray) -> np.ndarray:
    features = np.zeros((len(indices), NUM_METADATA_FEATURES), np.uint8)
    features[np.repeat(np.arange(len(indices)), indices.lengths), indices.values] = 1
    return features


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic regression model."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        penalty: float,
        towards: float = 0.0,
    ) -> LogisticModel:
        """Fit by Newton's method with step halving. L2 shrinks weights to ``towards`` and the bias weakly to 0."""
        penalties = np.r_[np.full(features.shape[1], penalty), 0.1]
        prior_mean = np.r_[np.full(features.shape[1], towards), 0]

        def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for start in range(0, len(features), EXAMPLES_AT_ONCE):
                batch = features[start : start + EXAMPLES_AT_ONCE]
                yield np.column_stack([batch, np.ones(len(batch))]), labels[
                    start : start + EXAMPLES_AT_ONCE
                ]

        def loss(weights: np.ndarray) -> float:
            logits = np.concatenate(
                [batch_features @ weights for batch_features, _ in iter_batches()]
            )
            return (
                np.sum(np.logaddexp(0, logits) - labels * logits)
                + penalties @ (weights - prior_mean) ** 2 / 2
            )

        weights = prior_mean
        while True:
            gradient = penalties * (weights - prior_mean)
            hessian = np.diag(penalties)
            for batch_features, batch_labels in iter_batches():
                probabilities = probability(batch_features @ weights)
                gradient += batch_features.T @ (probabilities - batch_labels)
                batch_features *= np.sqrt(probabilities * (1 - probabilities))[:, None]
                hessian += batch_features.T @ batch_features
            step = np.linalg.solve(hessian, gradient)
            while gradient @ step > 1e-4 and loss(weights - step) >= loss(weights):
                step /= 2
            if gradient @ step <= 1e-4:
                return cls(weights[:-1], float(weights[-1]))
            weights = weights - step

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> LogisticModel:
        """Apply Platt scaling using held-out examples. With fewer examples, the model changes less."""
        calibrator = LogisticModel.fit(
            self.log_odds(features)[:, None], labels, penalty=1.0, towards=1.0
        )
        slope = max(float(calibrator.weights[0]), 0.0)
        return LogisticModel(
            slope * self.weights,
            float(calibrator.weights[0]) * self.bias + calibrator.bias,
        )


def probability(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
