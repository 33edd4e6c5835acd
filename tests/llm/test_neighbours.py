"""Tests for nearest neighbour search with the hash-prefix forest, compared with brute force."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, query, collect_tuples
from tests.llm.made_up import with_conflicting_columns
from tests.made_up import INFINITY, NAN
from tillstar.llm.neighbours import (
    ExhaustiveSearch,
    ForestSettings,
    PrefixForest,
    embedding_neighbours,
    measure_recall,
    nearest_neighbours,
)


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(pa.table(list(zip(*rows)), schema=schema))


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count // 30, 24)).repeat(30, 0) + rng.normal(
        0, 0.1, (count, 24)
    )


def test_sample_recall_scores_and_order(spark, sample_dir):
    rows = query(sample_dir, "SELECT vec_id, embedding FROM embeddings")
    ids, vectors = map(np.array, zip(*rows))
    results = sorted(collect_tuples(embedding_neighbours(spark, sample_dir)))
    hits = 0
    for query_id, vector in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0]):
        distances = dict(zip(ids, np.linalg.norm(vectors - vector, axis=1)))
        _, ranks, neighbour_ids, scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(
            [distances[vec_id] for vec_id in neighbour_ids], rel=1e-14
        )
        hits += len(
            set(neighbour_ids) & set(sorted(distances, key=distances.get)[1:11])
        )
    assert hits >= 0.9 * len(results) > 0


@pytest.mark.parametrize(
    "shape", ["clusters", "unequal lengths", "far from the origin"]
)
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    points = generate_clustered_vectors(1500)
    if shape == "unequal lengths":
        points *= np.random.default_rng(1).lognormal(0, 2, (len(points), 1))
    points += 50 * (shape == "far from the origin")
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    settings = ForestSettings(shard_rows=800, block_queries=20)
    assert (
        measure_recall(
            vectors_df, vectors_df.filter("vec_id % 40 = 0"), settings=settings
        )
        >= 0.95
    )


def test_search_evaluates_few_candidates_for_clustered_vectors(monkeypatch):
    points = generate_clustered_vectors(6000)
    candidates = set()
    forest = PrefixForest(np.arange(len(points)), points, ForestSettings())
    original_within = forest._within
    monkeypatch.setattr(
        forest,
        "_within",
        lambda r, *args: candidates.update(r) or original_within(r, *args),
    )
    rows, _ = forest.search(0, points[0], 10)
    assert set(rows) <= set(range(1, 30)) and len(rows) == 10 and len(candidates) < 100


@pytest.mark.parametrize("scale", [1e-60, 1, 1e60])
@pytest.mark.parametrize("spread", [1e-10, 1e-4, 1])
def test_single_precision_does_not_prune_true_neighbours(scale, spread):
    points = scale * (1 + spread * np.random.default_rng(2).normal(size=(400, 24)))
    ids = np.arange(len(points))
    forest = PrefixForest(ids, points, ForestSettings(trees=4, recall=1))
    for query_id in range(0, len(points), 20):
        expected = ExhaustiveSearch(ids, points).search(query_id, points[query_id], 10)
        assert np.array_equal(forest.search(query_id, points[query_id], 10), expected)


def test_edge_case_rows_and_ties(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [NAN, 1], [1, -INFINITY]]
    rows = [
        (0, [1, 0]),
        (5, [1, 2]),
        (4, [1, -2]),
        (3, [1, 0]),
        (3, [1, 0]),
        (3, [1, 1]),
    ]
    rows += [
        (6, [-9, 0]),
        (7, [1, 0, 0]),
        (None, [1, 0]),
        *zip(range(100, 700, 100), invalid_vectors),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, rows), "shard", "dimension", "score", "query_id"
    )
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    expected = [(0, 1, 3, 0.0), (0, 2, 4, 2.0), (0, 3, 5, 2.0), (0, 4, 6, 10.0)]
    assert_same_rows(nearest_neighbours(vectors_df, queries_df), expected)
    assert_same_rows(nearest_neighbours(vectors_df, queries_df, k=2), expected[:2])
    assert collect_tuples(nearest_neighbours(vectors_df.limit(0), queries_df)) == []
    assert collect_tuples(nearest_neighbours(vectors_df, queries_df.limit(0))) == []


def test_duplicate_vectors_break_ties_by_lowest_id(spark):
    vectors_df = make_vectors_df(spark, [(vec_id, [1, 2, 3]) for vec_id in range(300)])
    settings = ForestSettings(shard_rows=64)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), 4, settings
    )
    assert_same_rows(neighbours_df, [(0, rank, rank, 0.0) for rank in range(1, 5)])
