"""Exact co-occurrence counts for frequent item pairs, for baskets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_safe_join, lookup_group
from tillstar.operators.ranking import top_n_per_group
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize

# Number of a basket's items self-joined under one join key. Baskets above this size are "large".
TILE_SIZE = 512


def frequent_pairs(
    df: DataFrame, min_support: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find item pairs that share at least ``min_support`` baskets in ``(basket, item)`` rows.

    Returns ``item_a`` < ``item_b``, their co-occurrence count (``shared``), each item's basket
    count (``baskets_a``, ``baskets_b``) and the total (``all_baskets``). Nothing is truncated;
    these optimisations reduce the work while keeping the result exact:

    * Items in fewer than ``min_support`` baskets cannot form a frequent pair and are pruned.
    * Prefix filter (Bayardo, Ma and Srikant, WWW 2007): each item is excluded from its
      ``min_support - 1`` largest large baskets. A frequent pair is still generated from its
      smallest shared basket, and excluded baskets are only probed for those candidates. A single
      huge basket therefore generates no candidates of its own.
    * The rest of a large basket is self-joined in tiles, distributed across many tasks.
    """
    basket_items = materialize(df.select("basket", "item").dropna().distinct())
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    is_large = F.col("size") > tile_size
    # Shuffle pairs as numeric IDs instead of long keys. Materializing keeps the IDs stable.
    indexed_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
        .withColumn("id", F.monotonically_increasing_id())
    )
    (num_baskets, num_large_baskets), items = run_concurrently(
        df.sparkSession,
        basket_sizes.select(F.count("*"), F.count_if(is_large)).first,
        lambda: materialize(indexed_items),
    )

    entries = skew_safe_join(
        basket_items, items.select("item", "id"), "item", "inner"
    ).drop("item")
    if num_large_baskets:
        entries_with_size = skew_safe_join(
            entries,
            materialize(basket_sizes.filter(is_large)),
            "basket",
            keys_from=basket_items,
        )
        pair_counts = _count_with_prefix_filter(
            materialize(entries_with_size), min_support, tile_size
        )
    else:
        pair_counts = _count_cooccurrences(entries, entries)

    pairs = frequent = materialize(pair_counts.filter(F.col("shared") >= min_support))
    for side in ("a", "b"):
        item_lookup = items.select("id", F.struct("item", "baskets")).toDF(
            side, f"about_{side}"
        )
        pairs = skew_safe_join(pairs, item_lookup, side, "inner", keys_from=frequent)
    item_a = F.least("about_a", "about_b")
    item_b = F.greatest("about_a", "about_b")
    return pairs.select(
        item_a["item"].alias("item_a"),
        item_b["item"].alias("item_b"),
        "shared",
        item_a["baskets"].alias("baskets_a"),
        item_b["baskets"].alias("baskets_b"),
        F.lit(num_baskets).cast("bigint").alias("all_baskets"),
    )


def _count_cooccurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count co-occurrences of IDs ``a`` and ``b``, joining on every column except ``id``."""
    join_keys = [name for name in left.columns if name != "id"]
    return (
        left.withColumnRenamed("id", "a")
        .join(right.withColumnRenamed("id", "b"), join_keys)
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )


def _count_in_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Count pairs using a tiled self-join, with about ``tile_size`` items per join key and side."""
    num_buckets = F.coalesce(F.ceil(F.col("size") / tile_size).cast("int"), F.lit(1))
    item_bucket = F.pmod(F.hash("id"), num_buckets)
    all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return _count_cooccurrences(
        entries.select(
            "basket", "id", item_bucket.alias("strip_a"), all_buckets.alias("strip_b")
        ),
        entries.select(
            "basket", "id", all_buckets.alias("strip_a"), item_bucket.alias("strip_b")
        ),
    )


def _count_with_prefix_filter(
    entries: DataFrame, min_support: int, tile_size: int
) -> DataFrame:
    """Count shared baskets for potentially frequent pairs. ``size`` is null for small baskets."""
    large_basket_entries = entries.filter("size IS NOT NULL")
    exclusions = materialize(
        top_n_per_group(
            large_basket_entries, ["id"], min_support - 1, F.desc("size"), "basket"
        )
        .groupBy("id")
        .agg(F.collect_list("basket").alias("sat_out"))
    )
    prefix_entries = skew_safe_join(entries, exclusions, "id").filter(
        F.isnull("sat_out") | ~F.array_contains("sat_out", F.col("basket"))
    )
    candidates = prefix_counts = materialize(_count_in_tiles(prefix_entries, tile_size))
    for side in ("a", "b"):
        candidates = skew_safe_join(
            candidates,
            exclusions.toDF(side, f"out_{side}"),
            side,
            keys_from=prefix_counts,
        )

    # A basket excluded for one item counts as shared if it also contains the other item.
    excluded_baskets = F.coalesce(F.array_union("out_a", "out_b"), "out_a", "out_b")
    other_id = F.when(F.array_contains("out_a", F.col("basket")), F.col("b")).otherwise(
        F.col("a")
    )
    probes = (
        candidates.filter(
            F.col("shared") + F.array_size(excluded_baskets) >= min_support
        )
        .withColumn("basket", F.explode(excluded_baskets))
        .select("a", "b", "basket", other_id.alias("id"))
    )
    memberships = materialize(large_basket_entries.select("basket", "id"))
    matches = lookup_group(probes, memberships, ["basket", "id"], "left_semi")
    return (
        prefix_counts.unionByName(matches.select("a", "b", F.lit(1).alias("shared")))
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
