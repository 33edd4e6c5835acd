"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, query, collect_tuples
from tests.llm.made_up import (
    make_docs_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm import jaccard_join
from tillstar.llm.duckdb_sql import SIMILAR_DOCUMENTS
from tillstar.llm.jaccard_join import JaccardJoin, similar_documents
from tillstar.llm.minhash_forest import MinHashForest


def brute_force_similar_pairs(texts):
    """Return the Jaccard similarity of every pair of texts scoring >= 0.8, keyed by index pair."""
    words = [(text or "").lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in words
    ]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    similarity = {
        (a, b): n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {pair: value for pair, value in similarity.items() if value >= 0.8}


def brute_force_clusters(rows):
    ids, texts = zip(*rows)
    clusters = [{i} for i in range(len(rows))]
    edges = brute_force_similar_pairs(texts)
    for a, b in edges:
        if b not in clusters[a]:
            for i in (merged := clusters[a] | clusters[b]):
                clusters[i] = merged
    degrees = Counter(i for pair in edges for i in pair)
    min_ids = [
        min({ids[i] for i in cluster} - {None}, default=None) for cluster in clusters
    ]
    return [(ids[i], min_ids[i], degrees[i]) for i in range(len(rows))]


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


BASE = generate_text("base", 150)
LONG = generate_text("long", 30_000)
TEXTS = [
    *(None, "", " \n", "one", "ONE", "one two", "two one", LONG, f"{LONG} more"),
    *(
        make_numbered_words(0, 14),
        make_numbered_words(0, 12),
        make_numbered_words(0, 10),
    ),
    *(make_numbered_words(100 + 9 * step, 200 + 9 * step) for step in range(40)),
    *(replace_random_words(BASE, seed, seed % 4) for seed in range(150)),
    *(f"{generate_text('shared', 60)} {generate_text(seed, 15)}" for seed in range(40)),
]
ROWS = [
    *zip(range(999, 0, -1), TEXTS),
    (7, BASE),
    (7, BASE),
    (7, "other"),
    (None, "alone"),
]


@pytest.fixture(scope="module")
def join(spark):
    docs = with_conflicting_columns(
        make_docs_df(spark, ROWS), "class_id", "n_links", "branches"
    )
    return JaccardJoin(docs, block_size=8000)


def test_clusters_and_edge_counts_match_brute_force(join, as_if_large):
    assert_same_rows(join.classes(), brute_force_clusters(ROWS))


def test_distinct_text_pairs_match_brute_force(join):
    min_id_by_text = {}
    for doc_id, text in ROWS[:-1]:
        min_id_by_text[text or ""] = min(doc_id, min_id_by_text.get(text or "", doc_id))
    ids = list(min_id_by_text.values())
    edges = brute_force_similar_pairs(min_id_by_text).items()
    assert_same_rows(
        join.pairs(), [(*sorted((ids[a], ids[b])), value) for (a, b), value in edges]
    )


def test_deduplication_keeps_one_row_per_cluster(join):
    representatives = {
        row
        for row, (doc_id, min_id, _) in zip(ROWS, brute_force_clusters(ROWS))
        if doc_id == min_id
    }
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.dtypes == join.docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "digest"),
        [(*row, "mine") for row in representatives],
    )


def test_large_cluster_is_deduplicated_with_small_tiles_and_linear_work(
    spark, monkeypatch
):
    near_duplicates = [
        (doc_id, replace_random_words(BASE, doc_id, 1)) for doc_id in range(1, 601)
    ]
    outlier = (700, replace_random_words(BASE, 700, 8))
    neighbor = (0, replace_random_words(near_duplicates[0][1], 0, 3))
    join = JaccardJoin(
        make_docs_df(spark, [*near_duplicates, outlier, neighbor]), block_size=8000
    )
    original_search = join._search_tiles
    tile_sizes = []

    def search_spy(visits_df, *args):
        tile_sizes.extend(
            Counter(collect_tuples(visits_df.select("block", "other"))).values()
        )
        return original_search(visits_df, *args)

    monkeypatch.setattr(join, "_search_tiles", search_spy)
    assert_same_rows(join.deduplicated(), [neighbor, outlier])
    assert max(tile_sizes) < 45 and sum(tile_sizes) < 6 * len(near_duplicates)


def expected_representatives(rows):
    return [
        row
        for row, (doc_id, min_id, _) in zip(rows, brute_force_clusters(rows))
        if doc_id == min_id
    ]


def test_outliers_near_large_cluster_take_linear_work(spark, monkeypatch):
    rows = [
        (doc_id, replace_random_words(BASE, doc_id, 5 if doc_id % 2 else 1))
        for doc_id in range(600)
    ]
    join = JaccardJoin(make_docs_df(spark, rows), block_size=4000)
    original_search = join._search_tiles
    visit_counts = []

    def search_spy(visits_df, *args):
        visit_counts.append(visits_df.count())
        return original_search(visits_df, *args)

    monkeypatch.setattr(join, "_search_tiles", search_spy)
    assert_same_rows(join.deduplicated(), expected_representatives(rows))
    assert sum(visit_counts) < 8 * len(rows)


def test_matches_to_short_text_at_threshold_are_not_pruned(spark):
    # The template has 100 shingles, so appending 25 words gives a similarity of exactly 0.8.
    template = make_numbered_words(0, 104)
    suffixes = (
        make_numbered_words(1000 * page, 1000 * page + 25 + page % 2)
        for page in range(1, 201)
    )
    rows = list(enumerate([template, *(f"{template} {suffix}" for suffix in suffixes)]))
    deduplicated_df = JaccardJoin(
        make_docs_df(spark, rows), block_size=4000
    ).deduplicated()
    assert_same_rows(deduplicated_df, [rows[0], *rows[1::2]])


def test_outliers_with_shared_edits_take_linear_work(spark, monkeypatch):
    outliers = [
        replace_random_words(BASE, f"outsider {seed}", 6) for seed in range(150)
    ]
    near_duplicates = [replace_random_words(BASE, seed, 1) for seed in range(150)]
    rows = list(
        enumerate([*near_duplicates, *outliers, *(f"{text} more" for text in outliers)])
    )
    join = JaccardJoin(make_docs_df(spark, rows), block_size=4000)
    original_search = join._search_tiles
    visit_counts = []

    def search_spy(visits_df, *args):
        visit_counts.append(visits_df.count())
        return original_search(visits_df, *args)

    monkeypatch.setattr(join, "_search_tiles", search_spy)
    assert_same_rows(join.deduplicated(), expected_representatives(rows))
    assert sum(visit_counts) < 6 * len(rows)


def test_large_cluster_across_many_small_blocks_needs_few_lookup_rows(
    spark, monkeypatch
):
    rows = [(doc_id, replace_random_words(BASE, doc_id, 4)) for doc_id in range(600)]
    join = JaccardJoin(make_docs_df(spark, rows), block_size=80_000)
    original_lookup = jaccard_join.lookup_group
    lookup_results = []

    def lookup_spy(*args):
        lookup_results.append(original_lookup(*args))
        return lookup_results[-1]

    monkeypatch.setattr(jaccard_join, "lookup_group", lookup_spy)
    assert join._blocks.filter("parts > 2").isEmpty()
    assert_same_rows(join.deduplicated(), expected_representatives(rows))
    num_leaves = sum(
        len(branches) for (branches,) in collect_tuples(join._blocks.select("branches"))
    )
    assert sum(joined_df.count() for joined_df in lookup_results) < num_leaves


@pytest.mark.parametrize("block_size", [3000, 20_000])
def test_deduplicates_variable_length_texts_with_common_edits(spark, block_size):
    words = BASE.split()
    excerpts = (" ".join(words[seed % 13 : 150 - seed % 29]) for seed in range(300))
    texts = [
        replace_random_words(text, seed, 1 + seed % 5, ["the", "of"])
        for seed, text in enumerate(excerpts)
    ]
    extended_words = [*words, *make_numbered_words(0, 150).split()]
    rows = list(
        enumerate(
            [
                *texts,
                *(" ".join(extended_words[i : i + 150]) for i in range(0, 150, 12)),
            ]
        )
    )
    deduplicated_df = JaccardJoin(
        make_docs_df(spark, rows), block_size=block_size
    ).deduplicated()
    assert_same_rows(deduplicated_df, expected_representatives(rows))


def test_sample_corpus_clusters_match_brute_force_and_sql(spark, sample_dir):
    rows = query(sample_dir, "SELECT doc_id, text FROM documents")
    clusters_df = similar_documents(spark, sample_dir)
    assert_same_rows(clusters_df, brute_force_clusters(rows))
    assert_matches_sql(clusters_df, SIMILAR_DOCUMENTS, sample_dir)


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(make_docs_df(spark, []))
    assert (
        collect_tuples(join.classes())
        == collect_tuples(join.pairs())
        == collect_tuples(join.deduplicated())
        == []
    )


def test_branch_depth_decreases_to_meet_target_recall():
    depths = [
        MinHashForest(recall=recall).branch_depth for recall in (0.9, 0.9999, 1 - 1e-9)
    ]
    assert depths == [8, 6, 3] and MinHashForest(threshold=0.5).branch_depth == 1
    with pytest.raises(ValueError, match="so few trees"):
        MinHashForest(threshold=0.1)


@pytest.mark.parametrize("shingles", [10, 400])
def test_branch_collision_rate_at_threshold_matches_theory(shingles):
    forest, collision_counts = MinHashForest(), []
    for start in range(0, 1_000_000, 1000):
        texts = (
            make_numbered_words(start, start + 4 + count)
            for count in (shingles, shingles * 4 // 5)
        )
        left, right = (forest.branches(forest.shingles(text)) for text in texts)
        collision_counts.append((left == right).sum())
    collision_prob = 0.8**forest.branch_depth
    assert min(collision_counts) > 0 and np.mean(collision_counts) == pytest.approx(
        32 * collision_prob, rel=0.04
    )
    assert np.var(collision_counts) == pytest.approx(
        32 * collision_prob * (1 - collision_prob), rel=0.2
    )
