"""Tests for shard assignment against sequential longest-processing-time (LPT) scheduling."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.made_up import (
    write_input_tables,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import frame
from tillstar.llm.sharding import ShardLoads, assign_shards, document_shards


def assign_shards_sequentially(sizes, num_shards):
    """Assign each group to the least-loaded shard in input order and return the shard IDs."""
    loads, assignments = [0] * num_shards, []
    for size in sizes:
        assignments.append(loads.index(min(loads)))
        loads[assignments[-1]] += size
    return assignments


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 500), st.integers(1, 60), max_size=8),
    st.integers(1, 7),
)
def test_batch_assignment_of_equal_size_groups_matches_sequential(
    histogram, num_shards
):
    sizes = sorted(Counter(histogram).elements(), reverse=True)
    expected = Counter(zip(sizes, assign_shards_sequentially(sizes, num_shards)))
    loads = ShardLoads(num_shards)
    for size, num_groups in sorted(histogram.items(), reverse=True):
        assert loads.place(size, num_groups) == [
            expected[size, shard] for shard in range(num_shards)
        ]


def test_batch_assignment_scales_to_trillions_of_groups():
    loads = ShardLoads(4)
    loads.place(10**12, 1)
    assert loads.place(1, 3 * 10**12 + 4) == [1, *[10**12 + 1] * 3]


def test_shard_assignments_match_sequential_reference(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (n, rng.choice([0, rng.randrange(400)]), rng.randrange(9)) for n in range(900)
    ]
    sizes = Counter()
    for _, key, weight in rows:
        sizes[key] += weight
    sorted_keys = sorted(sizes, key=lambda key: (-sizes[key], key))
    assignments = sorted(
        zip(
            (-sizes[key] for key in sorted_keys),
            assign_shards_sequentially(map(sizes.get, sorted_keys), 7),
        )
    )
    shard_by_key = {key: shard for key, (_, shard) in zip(sorted_keys, assignments)}

    input_df = with_conflicting_columns(
        frame(spark, rows, id="int", key="int", weight="int"), "shard", "slot"
    )
    sharded_df = assign_shards(input_df, F.col("key"), F.col("weight"), 7)
    next_slot, expected = Counter(), []
    for key, row_id in sorted((key, row_id) for row_id, key, _ in rows):
        expected.append(
            (row_id, shard_by_key[key], next_slot[shard_by_key[key]], "mine")
        )
        next_slot[shard_by_key[key]] += 1
    assert sharded_df.columns == input_df.columns
    assert_same_rows(sharded_df.select("id", "shard", "slot", "group"), expected)


def test_edge_case_documents(spark, tmp_path):
    texts = [
        None,
        "",
        "é",
        "é",
        generate_text(0, 50_000),
        *(generate_text(n, n) for n in range(1, 99)),
    ]
    rows = [*enumerate(texts), (2, "é"), (None, "é")]
    assignments = collect_dicts(
        document_shards(spark, write_input_tables(tmp_path, documents=rows))
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [(row["doc_id"], row["size"], row["text_crc32"]) for row in assignments],
        [
            (doc_id, len(content) + 16, zlib.crc32(content))
            for doc_id, content in encoded
        ],
    )
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert sorted(slots_by_shard) == list(range(40)) and slots_by_shard[0] == [0]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        len({row["shard"] for row in assignments if row["doc_id"] in (None, 2, 3)}) == 1
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark, tmp_path):
    assert collect_tuples(document_shards(spark, write_input_tables(tmp_path))) == []
    with pytest.raises(ValueError):
        document_shards(spark, str(tmp_path), shards=0)
