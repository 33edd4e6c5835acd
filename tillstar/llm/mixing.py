"""Resample a corpus to target domain weights, where a document can belong to several domains.

A classifier assigns each document a ``posterior`` over the domains. At sampling rate ``r``, a
document adds ``r * tokens * posterior`` to the expected token totals per domain. Rates are fitted
jointly by accelerated projected gradient descent on the squared error between totals and targets.

Each iteration is a single aggregation with no join. Rates are not stored between iterations: each
update is the posterior times one small vector, so tasks can recompute rates from the step history.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.batches import text_or_empty, with_batch_columns
from tillstar.llm.inputs import repartition_small_input
from tillstar.llm.text_classifier import (
    ClassifierSettings,
    TextClassifier,
    fit_classifier,
)
from tillstar.llm.training import sample_labelled_docs
from tillstar.sources.inputs import read_tables
from tillstar.sources.scratch import materialize

LOW_QUALITY = "low_quality"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Target token proportions per domain, for an output of ``size`` times the corpus token count.

    Weights for domains unknown to the classifier are ignored and the rest are renormalised. A known
    domain with no weight has a target of zero. If no known domain has a weight, sampling is
    uniform. Fitting converges when every domain's error is at most ``tolerance`` times the total
    target token count.
    """

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self):
        if not all(
            0 <= value < np.inf for value in (*self.weights.values(), self.size)
        ):
            raise ValueError("weights and size must be finite and not negative")


# Relative to a raw crawl, downsample English and low-quality text and upsample other languages.
BALANCED_MIXTURE = Mixture(
    {"en": 0.4, "de": 0.19, "fr": 0.19, "es": 0.17, LOW_QUALITY: 0.05}
)


@dataclass(frozen=True)
class Descent:
    """Gradient descent history: a momentum and a per-domain direction vector for each step."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def then(self, momentum: float, direction: np.ndarray) -> "Descent":
        return Descent(self.start, self.max_rate, (*self.steps, (momentum, direction)))

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Replay the recorded steps to compute sampling rates for the given posteriors."""
        rates = prev_rates = np.full(len(posteriors), float(self.start))
        for momentum, direction in self.steps:
            unclipped = rates + momentum * (rates - prev_rates) + posteriors @ direction
            rates, prev_rates = unclipped.clip(0, self.max_rate), rates
        return rates


def with_domain_posteriors(docs: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Add ``tokens`` (whitespace-delimited token count) and ``posterior`` (class probabilities).

    Null text is treated as empty. Existing columns with these names are overwritten.
    """

    def score_batch(batch: pa.Array) -> tuple[list[int], list[np.ndarray]]:
        texts = batch.to_pylist()
        return [len(text.split()) for text in texts], list(
            classifier.probabilities(texts)
        )

    schema = "tokens long, posterior array<double>"
    return with_batch_columns(docs, text_or_empty("text"), score_batch, schema)


def fit_sampling_rates(
    scored_docs: DataFrame, domains: Sequence[str], mixture: Mixture
) -> DataFrame:
    """Add a sampling ``rate`` and a sampled ``copies`` count to ``doc_id, tokens, posterior`` rows.

    Rates range from 0 to ``mixture.max_rate``, and equal posteriors get equal rates. Unreachable
    targets are approximated as closely as possible and a warning is logged. ``copies`` is the rate
    stochastically rounded using a hash of the id, so duplicate rows get the same count. All rows
    are preserved, and existing ``rate`` and ``copies`` columns are overwritten.
    """
    scored_docs = materialize(scored_docs)
    rates_df = _with_sampling_rates(
        scored_docs,
        _run_descent(scored_docs.select("tokens", "posterior"), domains, mixture),
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "doc_id", "tokens"), 11)
        / 2.0**53
    )
    return rates_df.withColumn(
        "copies", F.floor(F.col("rate") + uniform_draw).cast("int")
    )


def resample_corpus(
    docs: DataFrame, classifier: TextClassifier, mixture: Mixture
) -> DataFrame:
    """Repeat each row, unchanged, according to its ``copies`` count from ``fit_sampling_rates``.

    Null or empty texts are sampled normally but contribute no tokens. Long texts count in full and
    are never truncated. Null ids are hashed like any other id, and extra columns may have any name.
    Empty input produces empty output.
    """
    packed_docs = docs.select("doc_id", "text", F.struct("*").alias("row"))
    scored_docs = with_domain_posteriors(packed_docs, classifier).drop("text")
    rates_df = fit_sampling_rates(scored_docs, classifier.classes, mixture)
    return rates_df.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _with_sampling_rates(scored_docs: DataFrame, descent: Descent) -> DataFrame:
    def compute_rates(batch: pa.ListArray) -> list[np.ndarray]:
        return [descent.rates(batch.flatten().to_numpy().reshape(len(batch), -1))]

    return with_batch_columns(
        scored_docs, F.col("posterior"), compute_rates, "rate double"
    )


def _collect_sums(df: DataFrame, exprs: Sequence[Column]) -> np.ndarray:
    return np.array(
        df.agg(*(F.coalesce(F.sum(expr), F.lit(0.0)) for expr in exprs)).first()
    )


def _run_descent(
    scored_docs: DataFrame, domains: Sequence[str], mixture: Mixture
) -> Descent:
    descent = Descent(min(mixture.size, mixture.max_rate), mixture.max_rate)
    weights = np.array([mixture.weights.get(domain, 0.0) for domain in domains])
    if not weights.any():
        return descent
    posteriors = [F.col("posterior")[i] for i in range(len(domains))]
    domain_tokens = [posterior * F.col("tokens") for posterior in posteriors]
    gram = _collect_sums(
        scored_docs, [a * b for a in domain_tokens for b in posteriors]
    ).reshape(len(domains), -1)
    if not gram.any():
        return descent

    targets = weights / weights.sum() * mixture.size * gram.sum()
    # Precondition with the inverse Gram matrix of domain overlaps. This bounds the objective's
    # curvature by 1, and small domains converge as fast as large ones.
    preconditioner = np.linalg.inv(gram + 1e-6 * gram.trace() * np.eye(len(domains)))
    totals = prev_totals = descent.start * gram.sum(axis=1)
    abs_tolerance = mixture.tolerance * targets.sum()
    steps_since_restart = 0
    while np.abs(targets - totals).max() > abs_tolerance:
        stalled = (
            descent.steps and np.abs(totals - prev_totals).max() <= abs_tolerance / 100
        )
        if stalled or len(descent.steps) == mixture.max_steps:
            _log.warning(
                "the mix of %s has %s tokens, not %s", domains, totals, targets
            )
            break
        momentum = steps_since_restart / (steps_since_restart + 3)
        direction = preconditioner @ (
            targets - totals - momentum * (totals - prev_totals)
        )
        descent = descent.then(momentum, direction)
        expected_tokens = [tokens * F.col("rate") for tokens in domain_tokens]
        totals, prev_totals = (
            _collect_sums(_with_sampling_rates(scored_docs, descent), expected_tokens),
            totals,
        )
        # Adaptive restart: reset the momentum when the totals overshoot their targets.
        steps_since_restart = (
            steps_since_restart + 1
            if (targets - totals) @ preconditioner @ (totals - prev_totals) > 0
            else 0
        )
    return descent


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> TextClassifier:
    """Train a domain classifier with one class per ``lang`` and one for low-quality text.

    Low-quality documents are identified by the ``(doc_id, quality)`` rows in ``labels``.
    """
    quality_labels = labels.select("doc_id", F.col("quality").alias("label"))
    # Uniform sampling preserves the corpus class proportions, which the posteriors need as priors.
    sampled_docs = sample_labelled_docs(
        docs, quality_labels, settings.max_rows, balanced=False
    )
    domain = (
        F.when(F.col("label") > 0, F.col("lang")).otherwise(LOW_QUALITY).alias("domain")
    )
    return fit_classifier(
        materialize(sampled_docs.select("text", domain)), "domain", settings
    )


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, rate, copies and posteriors for the balanced mixture."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    classifier = fit_domain_classifier(docs, labels)
    scored_docs = with_domain_posteriors(
        repartition_small_input(docs), classifier
    ).select("doc_id", "source", "tokens", "posterior")
    domains = F.lit(classifier.classes).cast("array<string>").alias("domains")
    rates_df = fit_sampling_rates(scored_docs, classifier.classes, BALANCED_MIXTURE)
    return rates_df.select(
        "doc_id", "source", "tokens", "rate", "copies", domains, "posterior"
    )
