"""Sparse multinomial logistic regression on character n-gram TF-IDF features.

The model is trained online with FTRL-Proximal and elastic-net regularisation (McMahan et al.,
2013), which leaves most weights at exactly zero. Probabilities are then calibrated by temperature
scaling on a holdout set (Guo et al., 2017).
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import limit_batch_bytes
from tillstar.llm.training import bounded_sample, softmax

# Fibonacci hashing multiplier: 2**32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)
# Hold out every nth example of each class for calibration.
_CALIBRATION_STEP = 5
# Lookup table for Unicode letters and marks. Higher code points clip to the last entry, a letter.
_IS_LETTER = np.array(
    [unicodedata.category(chr(code_point))[0] in "LM" for code_point in range(0x10001)]
)


@dataclass(frozen=True)
class ClassifierSettings:
    """Feature extraction and training settings.

    Training uses at most ``max_rows`` untruncated texts, totalling at most ``max_bytes``. With
    ``letters_only``, each run of digits, punctuation and whitespace collapses to a single space.
    """

    letters_only: bool = False
    longest_ngram: int = 3
    hash_bits: int = 18
    l1: float = 0.02
    l2: float = 0.01
    learning_rate: float = 1.0
    damping: float = 0.1
    epochs: int = 3
    max_rows: int = 6000
    max_bytes: int = 24 << 20


def ngram_counts(
    text: str, settings: ClassifierSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-grams and their counts for the full text, padded with a space at each end."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    if settings.letters_only:
        is_letter = _IS_LETTER.take(characters, mode="clip")
        follows_letter = np.append(True, is_letter[:-1])
        characters = np.where(is_letter, characters, ord(" "))[
            is_letter | follows_letter
        ]
    hashes = [characters * _MULTIPLIER]
    for offset in range(1, settings.longest_ngram):
        hashes.append((hashes[-1][:-1] + characters[offset:]) * _MULTIPLIER)
    return np.unique(
        np.concatenate(hashes) >> 32 - settings.hash_bits, return_counts=True
    )


def inverse_document_frequencies(
    texts: DataFrame, settings: ClassifierSettings
) -> np.ndarray:
    """Compute each feature's smoothed IDF over all rows, shuffling only per-partition counts."""
    num_features = 1 << settings.hash_bits

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last entry holds the document count.
        counts = np.zeros(num_features + 1, np.int64)
        for batch in batches:
            counts[num_features] += len(batch)
            for text in batch["text"].to_pylist():
                counts[ngram_counts(text, settings)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    limit_batch_bytes(texts.sparkSession)
    partial_counts = texts.select("text").mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.zeros(num_features + 1)
    counts[total_counts["feature"].to_numpy()] = total_counts["texts"].to_numpy()
    return (
        1 + np.log((1 + counts[num_features]) / (1 + counts[:num_features]))
    ).astype(np.float32)


class Ftrl:
    """FTRL-Proximal optimiser, which derives weights from per-feature accumulators."""

    def __init__(self, num_classes: int, settings: ClassifierSettings):
        self.settings = settings
        self.pull = np.zeros((1 << settings.hash_bits, num_classes), np.float32)
        self.squares = np.zeros_like(self.pull)

    def weights(self) -> np.ndarray:
        """Return the current weights, one row per feature."""
        return self._leader(self.pull, np.sqrt(self.squares))

    def learn(
        self, indices: np.ndarray, values: np.ndarray, label: int, sample_weight: float
    ) -> None:
        """Train on one weighted example, updating only its active features."""
        linear_term = self.pull.take(indices, 0)
        grad_sq_sums = self.squares.take(indices, 0)
        grad_norms = np.sqrt(grad_sq_sums)
        weights = self._leader(linear_term, grad_norms)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, sample_weight * errors)
        grad_sq_sums += gradient**2
        sigma = (np.sqrt(grad_sq_sums) - grad_norms) / self.settings.learning_rate
        self.pull[indices] = linear_term + gradient - sigma * weights
        self.squares[indices] = grad_sq_sums

    def _leader(self, linear_term: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        settings = self.settings
        quadratic_term = (
            settings.damping + grad_norms
        ) / settings.learning_rate + settings.l2
        return (
            linear_term.clip(-settings.l1, settings.l1) - linear_term
        ) / quadratic_term


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, sample_weights: ArrayLike = 1
) -> float:
    """Return the maximum-likelihood softmax temperature, or 1 if there are no labels.

    Labels are smoothed with one pseudo-count; otherwise perfect predictions would drive the
    temperature to zero.
    """
    num_samples, num_classes = logits.shape
    if not num_samples:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_samples + 1 / num_classes) / (
        num_samples + 1
    )
    low, high = 0.01, 100.0
    # The loss is convex in the inverse temperature, so bisect on the sign of its gradient.
    while high / low > 1.0001:
        middle = (low * high) ** 0.5
        overconfident = (
            ((softmax(logits / middle) - targets) * logits).sum(axis=1) * sample_weights
        ).sum() > 0
        low, high = (middle, high) if overconfident else (low, middle)
    return low


class TextClassifier:
    """Predicts calibrated probabilities over ``classes``, the sorted distinct training labels.

    ``class_counts`` holds each label's count in the full corpus. Examples are reweighted to match
    these priors, so oversampling rare classes does not bias predictions against common ones.
    """

    def __init__(
        self,
        texts: list[str],
        labels: list[str],
        class_counts: Mapping[str, int],
        idf: np.ndarray,
        settings: ClassifierSettings,
    ):
        self.settings = settings
        self.idf = idf
        self.classes = sorted(set(labels))
        class_ids = np.array([self.classes.index(label) for label in labels], int)
        is_holdout = np.zeros(len(texts), bool)
        sample_weights = np.zeros(len(texts), np.float32)
        for class_id, label in enumerate(self.classes):
            class_rows = np.flatnonzero(class_ids == class_id)
            is_holdout[class_rows[_CALIBRATION_STEP - 1 :: _CALIBRATION_STEP]] = True
            sample_weights[class_rows] = (
                class_counts[label]
                / sum(class_counts.values())
                * len(texts)
                / len(class_rows)
            )

        learner = Ftrl(len(self.classes), settings)
        examples = [
            (*self.features(texts[i]), class_ids[i], sample_weights[i])
            for i in np.flatnonzero(~is_holdout)
        ]
        for example in examples * settings.epochs:
            learner.learn(*example)
        self.weights = learner.weights()
        holdout_logits = self.logits([texts[i] for i in np.flatnonzero(is_holdout)])
        self.temperature = fit_temperature(
            holdout_logits, class_ids[is_holdout], sample_weights[is_holdout]
        )

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a sparse, L2-normalised TF-IDF vector using sublinear term frequency."""
        indices, counts = ngram_counts(text, self.settings)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(indices)
        return indices, values / np.sqrt(values @ values)

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        """Return uncalibrated logits, one row per text."""
        logits = np.zeros((len(texts), len(self.classes)))
        for row, (indices, values) in zip(logits, map(self.features, texts)):
            row[:] = values @ self.weights.take(indices, 0)
        return logits

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return calibrated class probabilities, one row per text. Each row sums to 1."""
        return softmax(self.logits(texts) / self.temperature)


def fit_classifier(
    docs: DataFrame, label_col: str, settings: ClassifierSettings = ClassifierSettings()
) -> TextClassifier:
    """Train a classifier to predict ``label_col`` from ``text``.

    IDF and class priors use all labelled rows, while weights are fitted on a sample. Rows with a
    null text or label are dropped. If no rows remain, the classifier has no classes.
    """
    labelled_docs = docs.select(
        F.make_valid_utf8("text").alias("text"),
        F.col(label_col).cast("string").alias("label"),
    ).dropna()
    idf = inverse_document_frequencies(labelled_docs, settings)
    sample = bounded_sample(labelled_docs, settings.max_rows, settings.max_bytes)
    texts = sample["text"].to_pylist()
    labels = sample["label"].to_pylist()
    class_counts = (
        labelled_docs.filter(F.col("label").isin(set(labels))).groupBy("label").count()
    )
    return TextClassifier(texts, labels, dict(class_counts.collect()), idf, settings)
