"""Break-even discount analysis and classification of loss-making order lines."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.aggregates import has_multiple_values
from tillstar.functions.money import has_margin, margin_pct
from tillstar.models.training import WeightedExamples, train_test_split_by_year
from tillstar.plans.dimensions import with_product
from tillstar.schemas import SUB_CATEGORY_COLUMNS
from tillstar.sources.inputs import read_tables
from tillstar.sources.scratch import materialize

log = logging.getLogger(__name__)

# A margin that falls more slowly than this has no meaningful break-even point.
_FLAT_SLOPE_THRESHOLD = -0.001
_NUM_HASH_FEATURES = 1 << 12


def break_even_discounts(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Regress margin on discount per sub-category, and solve for the zero-margin discount."""
    can_fit = has_multiple_values("discount_rate")
    regression_cols = (margin_pct(), "discount_rate")
    intercept = F.col("intercept")
    slope = F.col("slope")
    return (
        with_product(
            fact.filter(has_margin() & _has_valid_discount_rate()),
            products,
            *SUB_CATEGORY_COLUMNS
        )
        .groupBy(*SUB_CATEGORY_COLUMNS)
        .agg(
            F.count("*").alias("line_count"),
            F.when(can_fit, F.regr_intercept(*regression_cols)).alias("intercept"),
            F.when(can_fit, F.regr_slope(*regression_cols)).alias("slope"),
        )
        .withColumn(
            "break_even_discount",
            F.when(slope < _FLAT_SLOPE_THRESHOLD, -intercept / slope),
        )
    )


def score_losses(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Predict ``loss_probability`` for the latest year's order lines, training on earlier years.

    The model is a logistic regression on discount and sub-category. If the training set is empty
    or has only one class, all lines get the same probability.
    """
    labelled = fact.filter("profit_amount IS NOT NULL").withColumn(
        "is_loss", fact.profit_amount < 0
    )
    train_df, test_df = (
        with_product(lines, products, *SUB_CATEGORY_COLUMNS)
        for lines in train_test_split_by_year(labelled)
    )
    examples = WeightedExamples(
        train_df, _loss_features(), "is_loss", _NUM_HASH_FEATURES
    )
    probability = F.lit(examples.mean_label)
    if examples.label_varies:
        regression = LogisticRegression(
            weightCol="weight", regParam=1e-4, maxIter=30, tol=1e-4
        )
        test_df = examples.fit_and_apply(regression, test_df)
        probability = vector_to_array(F.col("probability"))[1]
    return test_df.withColumn("loss_probability", probability).select(
        "row_id",
        "order_id",
        "product_key",
        "discount_rate",
        "is_loss",
        "loss_probability",
    )


def area_under_roc(scored: DataFrame, num_bins: int = 1000) -> float | None:
    """Approximate the ROC AUC of the loss predictions from a histogram of scores."""
    histogram = (
        scored.groupBy(F.floor(scored.loss_probability * num_bins))
        .agg(F.count_if(scored.is_loss), F.count_if(~scored.is_loss))
        .collect()
    )
    concordant_pairs = total_positives = total_negatives = 0
    for _, positives, negatives in sorted(histogram):
        concordant_pairs += positives * (total_negatives + negatives / 2)
        total_positives += positives
        total_negatives += negatives
    total_pairs = total_positives * total_negatives
    return concordant_pairs / total_pairs if total_pairs else None


def _has_valid_discount_rate() -> Column:
    return F.col("discount_rate").between(0, 1)


def _loss_features() -> dict[str, Column]:
    return {
        "discount": F.when(
            _has_valid_discount_rate(), F.round("discount_rate", 2)
        ).otherwise(0.0),
        "discount_unknown": F.when(_has_valid_discount_rate(), 0.0).otherwise(1.0),
        "given_away": F.when(F.col("sales_amount") <= 0, 1.0).otherwise(0.0),
        "range": F.concat_ws("/", *SUB_CATEGORY_COLUMNS),
    }


def discount_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the break-even discount for each sub-category."""
    return break_even_discounts(
        *read_tables(spark, data_dir, "fact_orders", "dim_products")
    )


def loss_line_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest year's order lines for loss risk, and log the ROC AUC."""
    scored = materialize(
        score_losses(*read_tables(spark, data_dir, "fact_orders", "dim_products"))
    )
    log.info("area under the ROC curve on the scored year: %s", area_under_roc(scored))
    return scored
