"""Similarity self-join of documents, using the Jaccard similarity of their word shingles.

1. Deduplicate identical texts and compute one LSH bucket (``branch``) per text for each tree.
2. Skip texts that share no bucket. Give every other text a blocking key (``home``), the minimum
   text hash across its buckets, and salt that key until each block fits in a task.
3. Replicate each text to one tile (a pair of blocks) per block it shares a bucket with. A candidate
   pair is therefore compared in exactly one tile, however many trees it collides in.
4. Search the tries in each tile and verify the candidates exactly. Tiles need not emit the pairs:
   a match count and a component root per text are enough to build the clusters.

No task receives more than two blocks, regardless of the size of a duplicate cluster. Counting the
matches among ``n`` distinct but similar texts takes ``n**2`` comparisons, distributed over tiles.
Deduplication needs no counts and connects such a cluster in linear time. Texts that only resemble
the cluster are then compared with just the blocks that pass an exact prefix filter on their rarest
shingles.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.batches import text_or_empty, with_batch_columns
from tillstar.llm.inputs import read_corpus
from tillstar.llm.minhash_forest import MinHashForest
from tillstar.llm.prefilter import split_by_bloom_filter
from tillstar.operators.components import connected_components
from tillstar.operators.joins import skew_safe_join, lookup_group
from tillstar.session import shuffle_partitions
from tillstar.sources.scratch import materialize

# Per-text overhead added to the shingle count when sizing a block, to bound the pairs per tile.
_SHINGLES_PER_TEXT = 256
# Random partitionings per skewed group. Unlike chained blocks, independent partitionings don't rely
# on any single block to keep a component connected.
_NUM_PARTITIONINGS = 3
# Sentinel size bound, so that index entries without a shingle count pass the size filter.
_UNBOUNDED = 1 << 62
# Floating-point tolerance, so that rounding doesn't drop pairs exactly at the threshold.
_MARGIN = 1e-3


class JaccardJoin:
    """Find near-duplicate texts in a DataFrame with an integer ``doc_id`` and a ``text`` column.

    Texts are lowercased and split on whitespace. A text shorter than the shingle size forms a
    single shingle, and long texts are not truncated. The threshold is inclusive. Null text is
    treated as empty, and all texts without words match each other. Rows are keyed by their text, so
    ids may be duplicated or null; null ids sort last. Extra input columns never collide with
    internal columns. Empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        forest: MinHashForest = MinHashForest(),
        block_size: int = 300_000,
    ):
        self.docs = docs
        self.forest = forest
        self.block_size = block_size

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for each input row.

        ``class_id`` is the minimum id in the row's cluster, a connected component of the match
        graph. ``n_links`` counts the other rows that match this one, including exact duplicates.
        """
        doc_digests = materialize(self.docs.select("doc_id", _digest()))
        clusters = self._groups(
            self._summarise_links(self._visits(_explode_leaves(self._blocks)))
        )
        return skew_safe_join(doc_digests, clusters, "digest").select(
            "doc_id",
            F.coalesce("leader.doc_id", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id, right_id, similarity`` for each matching pair of distinct texts.

        Each text is identified by the minimum id among its exact duplicates. The smaller id of a
        pair is on the left.
        """

        def format_pairs(
            tile: pa.Table, left: np.ndarray, right: np.ndarray, similarity: np.ndarray
        ):
            ids = tile["doc_id"]
            return {"a": ids.take(left), "b": ids.take(right), "similarity": similarity}

        assignments = self._visits(_explode_leaves(self._blocks))
        sorted_ids = F.array_sort(F.array("a", "b"))
        return self._search_tiles(
            assignments, format_pairs, "a long, b long, similarity double"
        ).select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "similarity",
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the minimum id from each cluster, with its columns unchanged."""
        rows = self.docs.select(_digest(), F.struct("*").alias("row"))
        clusters = self._groups(self._connecting_links())
        candidates, unique_rows = split_by_bloom_filter(rows, clusters, "digest")
        row_key = F.struct(F.col("row.doc_id").cast("long"), "digest")
        is_canonical = F.isnull("leader") | (
            row_key == F.struct("leader.doc_id", "leader.digest")
        )
        canonical_rows = skew_safe_join(candidates, clusters, "digest").filter(
            is_canonical
        )
        deduped = (
            canonical_rows.dropDuplicates(["digest"])
            .select("row")
            .union(unique_rows.select("row"))
        )
        return deduped.select("row.*")

    @cached_property
    def _texts(self) -> DataFrame:
        """One row per distinct text, with its ``node`` id, minimum id, row count and buckets."""
        forest = self.forest

        def compute_sketches(batch: pa.Array) -> tuple[list[int], list[np.ndarray]]:
            shingle_sets = [forest.shingles(text) for text in batch.to_pylist()]
            return list(map(len, shingle_sets)), list(
                map(forest.branches, shingle_sets)
            )

        rows = self.docs.select(F.col("doc_id").cast("long"), _digest(), "text")
        return materialize(
            with_batch_columns(
                rows,
                text_or_empty("text"),
                compute_sketches,
                "size long, branches array<long>",
            )
            .groupBy("digest", "size", "branches")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        """Texts with shared ``branches``, plus their blocking key ``home`` and salt ``part``."""
        entries = self._texts.select(
            F.explode("branches").alias("branch"),
            "node",
            "size",
            F.xxhash64("digest").alias("name"),
        )
        shared_buckets = materialize(
            entries.groupBy("branch")
            .agg(F.min("name").alias("home"), F.count("*").alias("texts"))
            .filter("texts > 1")
            .drop("texts")
        )
        candidates, _ = split_by_bloom_filter(
            entries.drop("name"), shared_buckets, "branch"
        )
        keyed_texts = (
            skew_safe_join(materialize(candidates), shared_buckets, "branch", "inner")
            .groupBy("node", "size")
            .agg(
                F.min("home").alias("home"), F.collect_list("branch").alias("branches")
            )
        )
        return self._split_homes(keyed_texts)

    def _parts(self, texts: DataFrame, group_col: str) -> DataFrame:
        """Return the number of ``parts`` needed for each group that exceeds the block size."""
        num_parts = F.ceil(_weight() / self.block_size)
        return materialize(
            texts.groupBy(group_col).agg(num_parts.alias("parts")).filter("parts > 1")
        )

    def _split_homes(self, texts: DataFrame) -> DataFrame:
        texts = materialize(texts.drop("parts", "part"))
        with_part_counts = skew_safe_join(
            texts, self._parts(texts, "home"), "home"
        ).fillna({"parts": 1})
        return with_part_counts.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))

    def _visits(self, entries: DataFrame) -> DataFrame:
        """Assign each text to tiles, pairing its ``block`` with each ``other`` in its buckets.

        Blocks in the same known component (``camp``) are not paired. Two index entries are
        candidates only if the size (``need``) of each is within the other's size bound (``reach``),
        so blocks without such an entry are pruned. Two ``is_lone`` entries never qualify, because
        their ``need`` exceeds their ``reach``.
        """
        entries = entries.withColumn("is_lone", F.col("need") > F.col("reach"))
        group_keys = ["branch", "home", "is_lone"]
        bounds = F.min("need").alias("need"), F.max("reach").alias("reach")
        block_bounds = materialize(
            entries.groupBy(*group_keys, "block", "camp").agg(*bounds)
        )
        group_bounds = block_bounds.groupBy(*group_keys, "camp").agg(*bounds)
        other_bounds = block_bounds.drop("home").toDF(
            "branch",
            "other_is_lone",
            "other",
            "other_camp",
            "other_need",
            "other_reach",
        )
        size_filter = "need <= other_reach AND other_need <= reach"
        candidate_blocks = materialize(
            skew_safe_join(group_bounds, other_bounds, "branch", "inner", block_bounds)
            .filter(
                "(camp = other_camp) IS NOT TRUE AND NOT (is_lone AND other_is_lone)"
            )
            .filter(size_filter)
            .select(*group_keys, "other", "other_need", "other_reach")
        )
        probes = entries.select("node", "block", *group_keys, "need", "reach")
        assignments = lookup_group(probes, candidate_blocks, group_keys).filter(
            size_filter
        )
        return self._with_ids(assignments.select("node", "block", "other").distinct())

    def _with_ids(self, assignments: DataFrame) -> DataFrame:
        texts = self._texts.select("node", "digest", "doc_id", "copies")
        return materialize(assignments.join(texts, "node"))

    def _with_text(self, rows: DataFrame) -> DataFrame:
        """Add the ``text`` column by joining on ``digest``."""
        texts = self.docs.select(_digest(), text_or_empty("text").alias("text"))
        candidate_texts, _ = split_by_bloom_filter(texts, rows, "digest")
        return rows.join(candidate_texts.distinct(), "digest")

    def _search_tiles(
        self, assignments: DataFrame, build_output: Callable[..., dict], columns: str
    ) -> DataFrame:
        """Search each tile for matches and apply ``build_output`` to the tile and its matches."""
        forest = self.forest

        def search_tile(tile: pa.Table) -> pa.Table:
            is_query = tile["is_asking"].to_numpy()
            # Assignments can be asymmetric, leaving a tile with rows from only one of its blocks.
            # Matches within a block belong to that block's diagonal tile.
            if is_query.all() and tile["first_block"][0] != tile["second_block"][0]:
                is_query = ~is_query
            return pa.table(
                build_output(tile, *forest.links(tile["text"].to_pylist(), is_query))
            )

        tiles = self._with_text(assignments).select(
            F.least("block", "other").alias("first_block"),
            F.greatest("block", "other").alias("second_block"),
            (F.col("block") <= F.col("other")).alias("is_asking"),
            "node",
            "doc_id",
            "copies",
            "text",
        )
        # Tiles are CPU-heavy for their size, so fix the partition count to prevent AQE coalescing.
        num_partitions = shuffle_partitions(tiles.sparkSession)
        tile_keys = tiles.columns[:2]
        return (
            tiles.repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(search_tile, columns)
        )

    def _summarise_links(self, assignments: DataFrame) -> DataFrame:
        """Return each matched ``node`` with its match count (``links``) and ``root`` per tile."""

        def summarise_tile(
            tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
        ):
            nodes = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            match_counts = np.zeros(len(tile), np.int64)
            np.add.at(match_counts, left, copies[right])
            np.add.at(match_counts, right, copies[left])
            roots = nodes[_find_component_roots(len(tile), left, right)]
            has_match = match_counts > 0
            return {
                "node": nodes[has_match],
                "root": roots[has_match],
                "links": match_counts[has_match],
            }

        return materialize(
            self._search_tiles(
                assignments, summarise_tile, "node long, root long, links long"
            )
        )

    def _connecting_links(self) -> DataFrame:
        """Find a subset of the matches that yields the same clusters as the full set.

        Each text in a skewed group is first compared with only a few blocks' worth of that group.
        Any large component found gets its own blocking key and needs no more internal comparisons.
        Texts in skewed groups then find each other's blocks by prefix filtering, and use LSH
        buckets only to find candidates outside the skewed groups.
        """
        hot_buckets = self._crowded_branches()
        if hot_buckets.isEmpty():
            return self._summarise_links(self._visits(_explode_leaves(self._blocks)))
        skewed_groups = self._crowds(hot_buckets)
        initial_matches = self._summarise_links(self._dealt(skewed_groups))

        prefixes = self._prefixes(skewed_groups.select("node"))
        blocks = self._regrouped(
            skewed_groups, _connected_components(initial_matches), prefixes
        )
        lsh_entries = _explode_leaves(blocks, is_lone=F.isnotnull("crowd"))
        prefix_entries = prefixes.join(blocks, "node").withColumn(
            "block", _blocking_key()
        )
        entries = materialize(
            lsh_entries.union(prefix_entries.select(lsh_entries.columns))
        )
        return initial_matches.union(self._summarise_links(self._visits(entries)))

    def _crowded_branches(self) -> DataFrame:
        """Find hot buckets, where the assignments or any one blocking key would overflow a tile.

        A large cluster can be spread over many small blocking keys by chance, so key sizes alone do
        not reveal the skew. ``host`` is the bucket's largest blocking key; larger ones sort first.
        """
        key_weights = (
            self._blocks.withColumn("branch", F.explode("branches"))
            .groupBy("branch", "home", "parts")
            .agg(_weight().alias("weight"))
        )
        is_hot = (F.sum("weight") / self.block_size * F.sum("parts") > 2) | (
            F.max("parts") > 2
        )
        largest_key = F.min(F.struct((-F.col("parts")).alias("rank"), "home"))
        buckets = key_weights.groupBy("branch").agg(
            largest_key.alias("host"), is_hot.alias("overfills")
        )
        return materialize(buckets.filter("overfills").drop("overfills"))

    def _crowds(self, hot_buckets: DataFrame) -> DataFrame:
        """Build skewed groups by reassigning each text in a hot bucket to its largest ``host``.

        If these texts kept their own small blocks, the whole group would be replicated to each one.
        """
        entries = self._blocks.select(
            "node", "size", F.explode("branches").alias("branch")
        )
        hot_by_node = skew_safe_join(entries, hot_buckets, "branch", "inner").groupBy(
            "node", "size"
        )
        return self._split_homes(hot_by_node.agg(F.min("host")["home"].alias("home")))

    def _dealt(self, skewed_groups: DataFrame) -> DataFrame:
        """Hash-partition each skewed group several times, pairing each block only with itself."""
        num_rounds = F.when(F.col("parts") > 1, _NUM_PARTITIONINGS).otherwise(1)
        block = F.xxhash64("home", "deal", F.pmod(F.xxhash64("node", "deal"), "parts"))
        replicated = skewed_groups.withColumn(
            "deal", F.explode(F.sequence(F.lit(0), num_rounds - 1))
        )
        return self._with_ids(
            replicated.select("node", block.alias("block"), block.alias("other"))
        )

    def _prefixes(self, nodes: DataFrame) -> DataFrame:
        """Build a prefix-filter entry for each shingle that could be a match's rarest shared one.

        For the rarest shared shingle, the text's ``rarer`` shingles are not in the intersection, so
        the similarity to a text of ``n`` shingles is at most ``(size - rarer) / (n + rarer)``. An
        entry's ``reach`` is the largest ``n`` for which this meets the threshold, and its ``need``
        is the text's size. Every match among these nodes thus has a compatible pair of entries.
        """
        forest = self.forest

        def compute_shingles(batch: pa.Array) -> list[list[np.ndarray]]:
            return [
                [forest.shingles(text).view(np.int64) for text in batch.to_pylist()]
            ]

        texts = materialize(
            nodes.join(self._texts.select("node", "digest", "size"), "node")
        )
        shingle_sets = with_batch_columns(
            self._with_text(texts),
            F.col("text"),
            compute_shingles,
            "shingles array<long>",
        )
        postings = materialize(
            shingle_sets.select("node", "size", F.explode("shingles").alias("shingle"))
        )
        doc_freqs = (
            postings.groupBy("shingle")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        # Materialize both sides so AQE can split the skewed partitions of very frequent shingles.
        shared_postings = postings.join(materialize(doc_freqs), "shingle")

        by_frequency_desc = Window.partitionBy("node").orderBy(
            F.desc("holders"), "shingle"
        )
        num_rarer = F.col("size") - F.col("overlap")
        max_union_size = F.floor(F.col("overlap") / forest.threshold + _MARGIN)
        return materialize(
            shared_postings.withColumn(
                "overlap", F.row_number().over(by_frequency_desc)
            )
            .filter(max_union_size >= F.col("size"))
            .select("node", "shingle", "holders", "size", max_union_size - num_rarer)
            .toDF("node", "branch", "holders", "need", "reach")
        )

    def _regrouped(
        self, skewed_groups: DataFrame, components: DataFrame, prefixes: DataFrame
    ) -> DataFrame:
        """Rebuild blocks, tagging texts by skewed group (``crowd``) and large component (``camp``).

        Other texts that are candidates for much of a skewed group are co-located in a few blocks.
        """
        exceeds_block_size = (
            F.col("holders") * (F.col("need") + _SHINGLES_PER_TEXT) > self.block_size
        )
        hot_nodes = (
            prefixes.filter("need <= reach")
            .filter(exceeds_block_size)
            .select("node")
            .distinct()
        )
        texts = materialize(
            self._blocks.drop("parts")
            .join(components, "node", "left")
            .join(
                skewed_groups.select("node", F.col("home").alias("crowd")),
                "node",
                "left",
            )
            .join(hot_nodes.withColumn("is_sought", F.lit(True)), "node", "left")
        )
        large_component = F.when(F.isnotnull("parts"), F.col("component"))
        fallback_key = F.xxhash64(F.coalesce("crowd", "home"), "is_sought")
        new_key = F.when(
            F.isnotnull(large_component), F.xxhash64(large_component)
        ).otherwise(fallback_key)
        with_part_counts = skew_safe_join(
            texts, self._parts(texts, "component"), "component"
        )
        return self._split_homes(
            with_part_counts.withColumns({"home": new_key, "camp": large_component})
        )

    def _groups(self, found: DataFrame) -> DataFrame:
        """Return ``digest``, ``n_links`` and ``leader`` for texts with near or exact duplicates.

        ``leader`` identifies the canonical record of the text's cluster.
        """
        texts = materialize(
            self._texts.join(_connected_components(found), "node", "left")
            .select(
                "digest",
                F.coalesce("component", "node").alias("component"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.struct(
                    F.isnull("doc_id").alias("has_no_id"), "doc_id", "digest"
                ).alias("rank"),
            )
            .filter("n_links > 0")
        )
        canonical = materialize(
            texts.groupBy("component").agg(F.min("rank").alias("leader"))
        )
        with_canonical = skew_safe_join(texts, canonical, "component")
        return materialize(with_canonical.select("digest", "n_links", "leader"))


def _explode_leaves(blocks: DataFrame, is_lone: Column | bool = False) -> DataFrame:
    """Return one index entry per text and LSH bucket.

    Any two entries in a bucket are candidates, unless ``is_lone`` is true for both.
    """
    return blocks.select(
        "node",
        "home",
        _blocking_key().alias("block"),
        F.explode("branches").alias("branch"),
        F.lit(None).cast("long").alias("camp"),
        F.when(F.lit(is_lone), _UNBOUNDED).otherwise(0).alias("need"),
        F.when(F.lit(is_lone), 0).otherwise(_UNBOUNDED).alias("reach"),
    )


def _blocking_key() -> Column:
    return F.xxhash64("home", "part")


def _weight() -> Column:
    return F.sum(F.col("size") + _SHINGLES_PER_TEXT)


def _connected_components(found: DataFrame) -> DataFrame:
    """Merge the per-tile summaries into a ``component`` and total ``links`` for each ``node``."""
    node_summaries = materialize(
        found.groupBy("node").agg(
            F.min("root").alias("star"), F.sum("links").alias("links")
        )
    )
    # Most clusters are already a single star graph. Only nodes with multiple roots connect stars.
    root_edges = (
        found.join(node_summaries.drop("links"), "node")
        .select("root", "star")
        .toDF("a", "b")
    )
    joined = skew_safe_join(
        node_summaries,
        connected_components(root_edges).toDF("star", "component"),
        "star",
    )
    return joined.select(
        "node", "links", F.coalesce("component", "star").alias("component")
    )


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count (five-word shingles, threshold 0.8)."""
    return JaccardJoin(read_corpus(spark, data_dir)).classes()
