"""Predict days to ship from features known at order time."""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import delivery_days
from tillstar.models.training import WeightedExamples, train_test_split_by_year
from tillstar.plans.dimensions import with_customer
from tillstar.sources.inputs import read_tables
from tillstar.sources.scratch import materialize

log = logging.getLogger(__name__)

# Small enough for the normal equation solver, which fits the model in one pass.
_NUM_HASH_FEATURES = 1 << 10


def predict_delivery_days(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``predicted_days`` for the latest year, from a ridge regression on earlier years."""
    shipped = fact.filter("ship_date >= order_date").select("*", delivery_days())
    train_df, test_df = (
        with_customer(lines, customers, "region", "state")
        for lines in train_test_split_by_year(shipped)
    )
    examples = WeightedExamples(
        train_df, _features(), "delivery_days", _NUM_HASH_FEATURES
    )
    prediction = F.lit(examples.mean_label)
    if examples.label_varies:
        regression = LinearRegression(
            weightCol="weight", regParam=0.01, solver="normal"
        )
        test_df = examples.fit_and_apply(regression, test_df)
        prediction = F.greatest("prediction", F.lit(0.0))
    return test_df.select(
        "row_id",
        "order_id",
        "region",
        "shipping_mode",
        "order_date",
        "delivery_days",
        prediction.alias("predicted_days"),
    )


def compute_rmse(scored: DataFrame) -> float | None:
    """Return the root mean squared error, in days."""
    error = scored.predicted_days - scored.delivery_days
    return scored.select(F.sqrt(F.avg(error * error))).first()[0]


def _features() -> dict[str, Column]:
    # Normalize shipping modes: the spelling variants are too rare to learn separately.
    mode = F.lower(F.trim("shipping_mode"))
    return {
        "mode": mode,
        "region": F.col("region"),
        "state": F.col("state"),
        "mode_in_region": F.concat_ws("/", mode, "region"),
        "month": F.month("order_date").cast("string"),
    }


def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days to ship for the latest year's order lines, and log the RMSE."""
    tables = read_tables(spark, data_dir, "fact_orders", "dim_customers")
    scored = materialize(predict_delivery_days(*tables))
    log.info(
        "root mean squared error on the scored year: %s days", compute_rmse(scored)
    )
    return scored
