"""Shared classifier utilities: bounded sampling of labelled rows and numerical helpers."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROWS_PER_SLICE = 32


def stratified_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash column ``draw``, round-robin across labels.

    Rows are ranked within hash buckets of each label, so a frequent label does not skew one task.
    The rank limit also lets Spark prune each bucket before the shuffle.
    """
    num_buckets = max_rows // _ROWS_PER_SLICE + 1
    bucket_window = Window.partitionBy(
        "label", F.pmod("draw", F.lit(num_buckets))
    ).orderBy("draw")
    ranked = df.withColumn("turn", F.row_number().over(bucket_window))
    candidates = ranked.filter(F.col("turn") <= 4 * _ROWS_PER_SLICE)
    return candidates.orderBy("turn", "draw").limit(max_rows).drop("turn")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = True
) -> DataFrame:
    """Sample at most ``max_rows`` of the ``(doc_id, label)`` rows and join them to their documents.

    Labels are sampled first and broadcast to avoid shuffling the text. If an id has several
    labels, the maximum is used; null ids and null labels are dropped.
    """
    doc_labels = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels = doc_labels.withColumn("draw", F.xxhash64("doc_id"))
    sampled = (
        stratified_sample(doc_labels, max_rows)
        if balanced
        else doc_labels.orderBy("draw").limit(max_rows)
    )
    return docs.drop("label").join(F.broadcast(sampled.drop("draw")), "doc_id")


def bounded_sample(labelled: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect at most ``max_rows`` distinct, untruncated rows totalling at most ``max_bytes``.

    The sample is balanced across ``label`` values as far as their row counts allow. Rows are
    selected and ordered by a content hash, so the sample does not depend on the partitioning.
    Rows containing a null are dropped.
    """
    columns = labelled.columns
    row_bytes = sum(
        F.octet_length(F.col(name).cast("string")).cast("long") for name in columns
    )
    hashed = labelled.dropna().withColumn("draw", F.xxhash64(*columns))
    candidates = hashed.select("label", "draw", row_bytes.alias("size")).distinct()

    hashes, remaining_bytes = [], max_bytes
    for row in stratified_sample(candidates, max_rows).collect():
        if row.size <= remaining_bytes:
            hashes.append(row.draw)
            remaining_bytes -= row.size
    sample_keys = labelled.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(hashes, pa.int64())})
    )
    sample = hashed.join(F.broadcast(sample_keys), "draw").dropDuplicates(["draw"])
    return sample.toArrow().sort_by("draw").select(columns).combine_chunks()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(values: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute a numerically stable softmax along ``axis``."""
    exp_values = np.exp(values - values.max(axis, keepdims=True, initial=-np.inf))
    return exp_values / exp_values.sum(axis, keepdims=True)


class Adam:
    """Gradient descent with running first and second moment estimates (Kingma and Ba, 2015)."""

    def __init__(self, weights: Mapping[str, np.ndarray], rate: float):
        self.weights = weights
        self.rate = rate
        self.steps = 0
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Mapping[str, np.ndarray], lr_scale: float = 1.0) -> None:
        """Update the weights in place, scaling the learning rate by ``lr_scale``."""
        self.steps += 1
        step_size = (
            lr_scale * self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for name, gradient in gradients.items():
            weight = self.weights[name]
            mean = self.means[name]
            mean_square = self.squares[name]
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient * gradient - mean_square)
            weight -= step_size * mean / (np.sqrt(mean_square) + 1e-4)
