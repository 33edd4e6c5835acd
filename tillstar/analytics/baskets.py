"""Market basket analysis, to assess the impact of dropping a low-margin product or product line."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.pairs import frequent_pairs
from tillstar.plans.dimensions import with_product
from tillstar.sources.inputs import read_table, read_tables
from tillstar.sources.scratch import materialize


def product_pairs(fact: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs ordered together. ``lift`` is observed over chance co-occurrence."""
    basket_items_df = fact.select("order_id", "product_key").toDF("basket", "item")
    pairs_df = frequent_pairs(basket_items_df, min_orders)
    observed = pairs_df.shared.cast("double") * pairs_df.all_baskets
    expected = pairs_df.baskets_a.cast("double") * pairs_df.baskets_b
    return pairs_df.select(
        pairs_df.item_a.alias("product_key_a"),
        pairs_df.item_b.alias("product_key_b"),
        pairs_df.shared.alias("pair_orders"),
        pairs_df.baskets_a.alias("orders_a"),
        pairs_df.baskets_b.alias("orders_b"),
        (observed / expected).alias("lift"),
    )


def frequent_sub_category_sets(
    fact: DataFrame,
    products: DataFrame,
    min_baskets: int = 5,
    min_share: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Return itemsets of two or more sub-categories that meet ``min_baskets`` and ``min_share``.

    A basket holds distinct names, so its size is bounded by sub-category count, not by order size.
    """
    baskets_df = materialize(
        with_product(
            fact.filter("order_id IS NOT NULL"), products, "product_sub_category"
        )
        .filter("product_sub_category IS NOT NULL")
        .groupBy("order_id")
        .agg(F.collect_set("product_sub_category").alias("items"))
        .select("items")
    )
    total_baskets = max(baskets_df.count(), 1)
    min_support_count = max(min_baskets, math.ceil(total_baskets * min_share))
    # FP-growth rounds minSupport up to a count; subtract 0.5 to get exactly min_support_count.
    model = FPGrowth(
        minSupport=min((min_support_count - 0.5) / total_baskets, 1.0)
    ).fit(baskets_df)
    return (
        model.freqItemsets.filter(F.col("freq") >= min_support_count)
        .select(
            F.array_join(F.sort_array("items"), "|").alias("sub_categories"),
            F.array_size("items").alias("set_size"),
            F.col("freq").alias("basket_count"),
            (F.col("freq") / total_baskets).alias("support"),
        )
        .filter("set_size > 1")
    )


def product_pairs_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that appear together in at least three orders."""
    return product_pairs(read_table(spark, data_dir, "fact_orders"))


def frequent_subcategory_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sub-category itemsets that appear in at least 5 orders and 0.5% of all orders."""
    return frequent_sub_category_sets(
        *read_tables(spark, data_dir, "fact_orders", "dim_products")
    )
