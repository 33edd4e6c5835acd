"""Approximate nearest neighbour search with an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes vectors to long strings of random hyperplane sign bits and stores them in a sorted
array, so hashes with a common prefix are adjacent. A query starts at its longest prefix match in
each tree. The prefix is then shortened across all trees together, until any vector closer than the
current results would have been found with the target probability (Aumüller et al., 2019).

Vectors are hash-partitioned into shards of bounded size, each with its own forest. Queries run
against every shard in blocks, and each task emits only the top-k neighbours per query.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.batches import concat_ranges
from tillstar.operators.ranking import top_n_per_group
from tillstar.sources.inputs import read_table

# Hash length in bits. The tree number is packed into the high bits of the same 64-bit integer.
_HASH_BITS = 48
_HASH_BATCH_SIZE = 512


@dataclass(frozen=True)
class ForestSettings:
    """LSH Forest settings. ``recall`` is the minimum probability of finding each true neighbour."""

    trees: int = 128
    recall: float = 0.95
    shard_rows: int = 16384
    block_queries: int = 16384
    seed: int = 0


class ExhaustiveSearch:
    """Brute-force search over all vectors in a shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and distances of the ``k`` nearest vectors, excluding ``query_id``."""
        return self._nearest(np.flatnonzero(self.ids != query_id), query, k)

    def _nearest(
        self, indices: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        differences = self.vectors[indices] - query
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        if len(indices) > k:
            within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
            indices = indices[within_cutoff]
            distances = distances[within_cutoff]
        top_k = np.lexsort((self.ids[indices], distances))[:k]
        return indices[top_k], distances[top_k]


class PrefixForest(ExhaustiveSearch):
    """LSH Forest index that only scores vectors with a long enough prefix match in some tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings):
        super().__init__(ids, vectors)
        self.trees = settings.trees
        self.recall = settings.recall
        shape = (vectors.shape[1], self.trees * _HASH_BITS)
        self.planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        self.norms = np.linalg.norm(vectors, axis=1)
        self.directions = _to_unit_vectors(vectors)
        self.shortest, self.longest = self.norms.min(), self.norms.max()

        batches = np.array_split(
            self.directions, math.ceil(len(vectors) / _HASH_BATCH_SIZE)
        )
        hashes = np.ascontiguousarray(
            np.vstack([self._hash(batch) for batch in batches]).T
        )
        self.rows = np.pad(hashes.argsort(axis=1).astype(np.int32).ravel(), 1)
        hashes.sort(axis=1)
        # Pad with sentinels that match no tree, so every range has an entry on both sides.
        self.strings = np.concatenate(
            [[0], hashes.ravel(), [self.trees + 1 << _HASH_BITS]]
        )

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and distances of the approximate top ``k``, excluding ``query_id``."""
        unit_query = _to_unit_vectors(query[None])
        query_norm = math.sqrt(query @ query)
        (query_hashes,) = self._hash(unit_query)
        low, high = np.tile(self.strings.searchsorted(query_hashes), (2, 1))
        seen = self.ids == query_id
        indices = np.zeros(0, np.int32)
        distances = np.zeros(0)
        while True:
            # In each tree, the longest unvisited prefix match is adjacent to the scanned range.
            mismatch = np.minimum(
                self.strings[low - 1] ^ query_hashes, self.strings[high] ^ query_hashes
            )
            depth = _HASH_BITS - int(mismatch.min()).bit_length()
            if depth < 0:
                break
            radius = distances[-1] if len(indices) == k else math.inf
            if (
                radius < math.inf
                and self._chance_to_meet(query, radius, depth + 1) >= self.recall
            ):
                break

            suffix_mask = (1 << _HASH_BITS - depth) - 1
            trees = np.flatnonzero(mismatch <= suffix_mask)
            new_low = self.strings.searchsorted(query_hashes[trees] & ~suffix_mask)
            new_high = self.strings.searchsorted(
                query_hashes[trees] | suffix_mask, "right"
            )
            starts = np.append(new_low, high[trees])
            ends = np.append(low[trees], new_high)
            low[trees], high[trees], prev_seen = new_low, new_high, seen.copy()
            seen.put(self.rows.take(concat_ranges(starts, ends - starts)), True)
            candidates = self._within(
                np.flatnonzero(seen != prev_seen), unit_query[0], query_norm, radius
            )
            if len(candidates):
                indices, distances = self._nearest(
                    np.append(indices, candidates), query, k
                )
        return indices, distances

    def _hash(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute one hash per vector and tree."""
        signs = np.packbits(unit_vectors @ self.planes > 0).reshape(
            len(unit_vectors), self.trees, -1
        )
        padded = np.zeros((len(unit_vectors), self.trees, 8), np.uint8)
        padded[..., -_HASH_BITS // 8 :] = signs
        return padded.view(">i8")[..., 0] | np.arange(1, self.trees + 1) << _HASH_BITS

    def _within(
        self,
        indices: np.ndarray,
        unit_query: np.ndarray,
        query_norm: float,
        radius: float,
    ) -> np.ndarray:
        """Keep candidates that may be within ``radius``, allowing for float32 rounding error."""
        norms = self.norms.take(indices)
        cosines = self.directions.take(indices, 0) @ unit_query
        rounding_error = (len(unit_query) + 4) * 2.0**-23
        min_sq_distances = (norms * norms + query_norm * query_norm) * (
            1 - rounding_error
        ) - 2 * query_norm * norms * cosines
        return indices[~(min_sq_distances > radius * radius)]

    def _chance_to_meet(self, query: np.ndarray, distance: float, depth: int) -> float:
        """Return a lower bound on the collision probability for a vector within ``distance``.

        A collision means sharing a ``depth``-bit prefix with the query in at least one tree.
        """
        query_sq_norm = query @ query
        # Among vectors within the distance, this norm allows the largest angle to the query.
        worst_norm = min(
            max(math.sqrt(max(query_sq_norm - distance**2, 0)), self.shortest),
            self.longest,
        )
        cosine = (query_sq_norm + worst_norm**2 - distance**2) / (
            2 * math.sqrt(query_sq_norm) * worst_norm
        )
        bit_match_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return 1 - (1 - bit_match_prob**depth) ** self.trees


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per query as ``query_id, rank, vec_id, score``.

    Both inputs need an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
    The score is the double-precision Euclidean distance, with ties broken by the smaller id. Each
    query searches all vectors of the same dimension except those with its own id. Rows are dropped
    if the id is null, or if the vector is null, zero or has a null or non-finite component.
    Duplicate ids appear once, with their minimum distance. Empty input produces empty output.
    """
    return _search(
        vectors, queries, k, settings, lambda *shard: PrefixForest(*shard, settings)
    )


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> float:
    """Compute the forest's recall@k against brute-force ground truth."""
    approx_df = nearest_neighbours(vectors, queries, k, settings).withColumn(
        "found", F.lit(1)
    )
    exact_df = _search(vectors, queries, k, settings, ExhaustiveSearch)
    hits = exact_df.join(approx_df, ["query_id", "vec_id"], "left").fillna({"found": 0})
    return hits.agg(F.coalesce(F.avg("found"), F.lit(1.0))).first()[0]


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings,
    build_index: Callable[[np.ndarray, np.ndarray], ExhaustiveSearch],
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(query_block):
            index = build_index(*_to_numpy_arrays(shard))
            # Over-fetch so that duplicate ids cannot displace other ids from the top k.
            fetch_k = k + len(shard) - len(np.unique(index.ids))
            for query_id, query in zip(*_to_numpy_arrays(query_block)):
                indices, distances = index.search(query_id, query, fetch_k)
                top_k = np.sort(np.unique(index.ids[indices], return_index=True)[1])[:k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        index.ids[indices[top_k]],
                        distances[top_k],
                    )
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    num_shards = math.ceil(vectors.count() / settings.shard_rows) or 1
    num_blocks = math.ceil(queries.count() / settings.block_queries) or 1
    keyed_vectors = (
        _filter_valid_vectors(vectors)
        .withColumn("shard", _hash_partition_id(num_shards))
        .withColumn("block", _explode_partition_ids(num_blocks))
    )
    keyed_queries = (
        _filter_valid_vectors(queries)
        .withColumn("block", _hash_partition_id(num_blocks))
        .withColumn("shard", _explode_partition_ids(num_shards))
    )
    group_keys = ("dimension", "shard", "block")
    candidates = (
        keyed_vectors.groupBy(*group_keys)
        .cogroup(keyed_queries.groupBy(*group_keys))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    ranked_df = top_n_per_group(candidates, ["query_id"], k, "score", "vec_id")
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.hash("vec_id", "embedding"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        df.filter(
            F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
        )
        .select(F.col("vec_id").cast("long"), "embedding")
        .distinct()
        .withColumn("dimension", F.size("embedding"))
    )


def _to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalise to float32 unit vectors, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.astype(np.float64).reshape(
        len(table), -1
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id that is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter(F.col("vec_id") % 100 == 0))
