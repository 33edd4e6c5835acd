"""Tests for corpus jobs on a cluster whose checkpoint directory has no URI scheme."""

import pytest

from tests.compare import assert_same_rows, collect_tuples
from tests.llm.made_up import generate_corpus, write_input_tables, generate_text
from tillstar.llm import jaccard_join, mixing, sharding, warc
from tillstar.session import clone_session

JOBS = [
    jaccard_join.similar_documents,
    mixing.document_rates,
    sharding.document_shards,
    warc.archived_pages,
]


@pytest.mark.parametrize("job", JOBS)
def test_checkpoint_path_and_uri_produce_same_rows(
    spark, on_shared_mount, tmp_path, job
):
    # Synthetic test pages.
    pages = [
        (page_id, f"https://example.org/{page_id}", generate_text(page_id % 3, 50))
        for page_id in range(9)
    ]
    input_dir = write_input_tables(tmp_path, pages=pages, **generate_corpus(60))
    uri_session = clone_session(
        spark, {"spark.checkpoint.dir": (tmp_path / "other").as_uri()}
    )
    rows = collect_tuples(job(on_shared_mount, input_dir))
    assert rows and any((tmp_path / "mount").rglob("*.parquet"))
    assert_same_rows(rows, job(uri_session, input_dir))
