"""Next-product recommendations per customer, based on recent popularity and association rules."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.analytics.baskets import product_pairs
from tillstar.functions.aggregates import sum_if
from tillstar.operators.joins import skew_safe_join
from tillstar.operators.ranking import top_n_per_group
from tillstar.operators.running import RangePartitionedWindow, running_row_number
from tillstar.operators.summaries import union_by_name
from tillstar.session import run_concurrently
from tillstar.sources.inputs import read_table
from tillstar.sources.scratch import materialize

# Smoothing prior added to each product's order count, so small samples do not inflate confidence.
_PRIOR_ORDERS = 10


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for popularity and rule scoring. The defaults target orders in the coming months.

    An order's weight halves every ``half_life_days``. A rule requires a product pair to appear in
    at least ``min_orders`` orders with at least ``min_confidence``; set these to 1 and 0 to keep
    all rules. Rules describe products bought in the same order, so use a ``rule_weight`` of 1 for
    basket completion.
    """

    half_life_days: float = 180
    rule_weight: float = 0.1
    min_orders: int = 3
    min_confidence: float = 0.1


def association_rules(
    fact: DataFrame, min_orders: int, min_confidence: float
) -> DataFrame:
    """Return the ``confidence`` that an order with ``product_key`` also contains ``companion``."""
    directed_rules = (
        F.struct(
            F.col(f"product_key_{lhs}").alias("product_key"),
            F.col(f"product_key_{rhs}").alias("companion"),
            (F.col("pair_orders") / (F.col(f"orders_{lhs}") + _PRIOR_ORDERS)).alias(
                "confidence"
            ),
        )
        for lhs, rhs in (("a", "b"), ("b", "a"))
    )
    rules = product_pairs(fact, min_orders).select(F.inline(F.array(*directed_rules)))
    return rules.filter(rules.confidence >= min_confidence)


def recommend(
    fact: DataFrame, count: int = 5, scoring: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Return each customer's highest-scoring unpurchased products, with their ``rank``.

    A product's ``score`` is its recency-weighted share of orders, plus the weighted mean confidence
    of the rules from the customer's purchases to that product. The result is exact without scoring
    the full catalogue: a product with no matching rule can only be recommended if it is among the
    customer's ``count`` most popular unpurchased products.
    """
    order_lines = fact.filter("product_key IS NOT NULL")
    histories, rules, catalogue = run_concurrently(
        fact.sparkSession,
        lambda: materialize(fact.select("customer_key", "product_key").distinct()),
        lambda: materialize(
            association_rules(order_lines, scoring.min_orders, scoring.min_confidence)
        ),
        lambda: materialize(_rank_by_popularity(order_lines, scoring.half_life_days)),
    )
    # Score on numeric IDs instead of long keys: popularity rank and a generated customer ID.
    product_ranks = catalogue.select("product_key", "place")
    customers = materialize(
        histories.groupBy("customer_key")
        .agg(F.count("product_key").alias("owned"))
        .withColumn("customer", F.monotonically_increasing_id())
    )
    purchases = skew_safe_join(histories, product_ranks, "product_key", "inner")
    purchases = skew_safe_join(
        purchases, customers, "customer_key", "inner", keys_from=histories
    )
    indexed_rules = skew_safe_join(rules, product_ranks, "product_key")
    indexed_rules = skew_safe_join(
        indexed_rules,
        product_ranks.toDF("companion", "leads_to"),
        "companion",
        keys_from=rules,
    )
    purchases, indexed_rules = run_concurrently(
        fact.sparkSession,
        partial(materialize, purchases.select("customer", "place", "owned")),
        partial(materialize, indexed_rules.select("place", "leads_to", "confidence")),
    )

    popular = _popularity_candidates(customers, purchases, count)
    candidates = _unpurchased_candidates(popular, purchases, indexed_rules)
    scored = skew_safe_join(candidates, catalogue, "place", "inner", keys_from=popular)
    scored = scored.withColumn(
        "score", scored.popularity + scoring.rule_weight * scored.evidence
    )
    top_products = top_n_per_group(
        scored, ["customer"], count, F.desc("score"), "place"
    )
    return top_products.join(customers, "customer").select(
        "customer_key", "rank", "product_key", "score"
    )


def _popularity_candidates(
    customers: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Return popularity ranks that cover each customer's top ``count`` unpurchased products.

    Each such rank is within ``count`` positions after the start of the catalogue or a purchase, and
    that purchase's rank is at most the number of purchased products plus ``count``.
    """
    top_purchases = purchases.filter(F.col("place") < F.col("owned") + count)
    start_ranks = union_by_name(
        customers.select("customer", F.lit(0).alias("place")),
        top_purchases.drop("owned"),
    )
    next_ranks = F.sequence(F.col("place") + 1, F.col("place") + count)
    return start_ranks.select("customer", F.explode(next_ranks).alias("place"))


def _unpurchased_candidates(
    popular: DataFrame, purchases: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return unpurchased popularity and rule candidates per customer, with their ``evidence``."""
    rule_candidates = skew_safe_join(purchases, rules, "place", "inner").selectExpr(
        "customer", "leads_to AS place", "confidence / owned AS evidence"
    )
    return (
        union_by_name(popular, rule_candidates, purchases)
        .groupBy("customer", "place")
        .agg(
            F.zeroifnull(F.sum("evidence")).alias("evidence"),
            F.count("owned").alias("bought"),
        )
        .filter("bought = 0")
    )


def _rank_by_popularity(order_lines: DataFrame, half_life_days: float) -> DataFrame:
    """Return each product's recency-weighted share of orders and descending rank (``place``).

    Orders with a null date get the same weight as the oldest orders.
    """
    day = F.unix_date("order_date")
    min_day, max_day = order_lines.select(F.min(day), F.max(day)).first()
    age = (max_day or 0) - F.coalesce(F.max(day), F.lit(min_day or 0))
    weight = F.pow(0.5, age / half_life_days).alias("weight")
    valid_lines = order_lines.filter("order_id IS NOT NULL")
    weighted_counts = (
        order_lines.groupBy("product_key", "order_id")
        .agg(weight)
        .groupBy("product_key")
        .agg(sum_if(F.isnotnull("order_id"), "weight").alias("orders"))
    )
    total_weight = (
        valid_lines.groupBy("order_id").agg(weight).select(F.sum("weight")).first()[0]
        or 1
    )
    return (
        RangePartitionedWindow(
            weighted_counts, ["orders", "product_key"], descending={"orders"}
        )
        .running(place=running_row_number())
        .select(
            "product_key", "place", (F.col("orders") / total_weight).alias("popularity")
        )
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products for each customer."""
    return recommend(read_table(spark, data_dir, "fact_orders"))
