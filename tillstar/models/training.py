"""Training helpers for order-line models: a train/test split by year and weighted examples."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.sources.scratch import materialize


def train_test_split_by_year(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (train, test), holding out the latest year. Both filters support predicate pushdown."""
    (split_date,) = lines.select(
        F.trunc(F.max("order_date"), "year").cast("string")
    ).first()
    is_train = F.col("order_date") < F.lit(split_date).cast("date")
    return lines.filter(is_train), lines.filter(~is_train)


class WeightedExamples:
    """Training data aggregated to distinct feature and label combinations, weighted by row count.

    This gives the same fit as the full table, but scans the input once instead of per iteration.
    Features are hashed into ``slots`` buckets, so null and unseen values need no vocabulary.
    """

    def __init__(
        self, lines: DataFrame, features: Mapping[str, Column], label: str, slots: int
    ):
        self._features = {f"feature_{name}": value for name, value in features.items()}
        self._hasher = FeatureHasher(
            inputCols=list(self._features), outputCol="features", numFeatures=slots
        )
        self._examples = materialize(
            lines.withColumns(self._features)
            .groupBy(*self._features, F.col(label).cast("double").alias("label"))
            .agg(F.count("*").alias("weight"))
        )
        self.mean_label, self.label_varies = self._examples.selectExpr(
            "coalesce(sum(label * weight) / sum(weight), 0D)",
            "(min(label) < max(label)) IS TRUE",
        ).first()

    def fit_and_apply(self, estimator: Estimator, lines: DataFrame) -> DataFrame:
        """Fit an estimator that uses the ``weight`` column, then apply the model to ``lines``."""
        model = estimator.fit(self._hasher.transform(self._examples))
        return model.transform(
            self._hasher.transform(lines.withColumns(self._features))
        )
