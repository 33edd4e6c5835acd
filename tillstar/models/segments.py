"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.analytics.customers import compute_rfm_metrics
from tillstar.functions.parsing import is_finite
from tillstar.sources.inputs import read_table

log = logging.getLogger(__name__)

_RFM_COLUMNS = ("recency_days", "order_count", "total_spend")
# K-means can hit a poor local optimum, so restart while unexplained variance exceeds this ratio.
_MAX_UNEXPLAINED_VARIANCE_RATIO = 0.42
_MAX_STARTS = 5


def value_clusters(fact: DataFrame, clusters: int = 4) -> DataFrame:
    """Return each customer's RFM metrics and k-means ``cluster``.

    Metrics are log-transformed and standardised so that neither spend nor a few very large
    accounts dominate the clustering.
    """
    customers = compute_rfm_metrics(fact)
    log_metrics = [_log_transform(name) for name in _RFM_COLUMNS]
    num_customers, *moments = customers.select(
        F.count("*"),
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in log_metrics)
    ).first()
    scaled_features = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(log_metrics, moments)
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("cluster", F.lit(0))

    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(k=clusters, maxIter=100, tol=0.02, predictionCol="cluster")
    fits = []
    for seed in range(_MAX_STARTS):
        model = k_means.setSeed(seed).fit(features_df)
        fits.append(
            (model.summary.trainingCost / (num_customers * len(scaled_features)), model)
        )
        if fits[-1][0] <= _MAX_UNEXPLAINED_VARIANCE_RATIO:
            break
    unexplained_ratio, best_model = min(fits, key=lambda fit: fit[0])
    log.info(
        "the clusters explain %.0f%% of the variance", 100 * (1 - unexplained_ratio)
    )
    return best_model.transform(features_df).drop("features")


def _log_transform(col_name: str) -> Column:
    is_valid = (F.col(col_name) > 0) & is_finite(col_name)
    return F.when(is_valid, F.log1p(col_name)).otherwise(0.0)


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments for targeted marketing."""
    return value_clusters(read_table(spark, data_dir, "fact_orders"))
