"""Per-stage and end-to-end tests for the corpus pipeline, using a corpus with injected edge cases."""

import pytest

import corpus_pipeline
from tests.compare import collect_tuples
from tests.llm.made_up import (
    TOXIC_WORDS,
    generate_corpus,
    write_input_tables,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm.prefilter import split_by_bloom_filter
from tillstar.sources.inputs import read_table
from tillstar.sources.scratch import materialize

ORIGINAL = generate_text("original", 300)
INJECTED_DOCS = [
    (1001, f"{generate_text('long', 40_000)} {' '.join(TOXIC_WORDS)}", "en"),
    (1002, None, "en"),
    (1003, "", None),
    (1004, "12 34 ?!", "de"),
    *[(1005, ORIGINAL, "en")] * 2,
    (1006, ORIGINAL, None),
    (1007, replace_random_words(ORIGINAL, 0, 2), "en"),
    (None, generate_text("no id", 50, "de"), "de"),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    tables = generate_corpus()
    data_dir = write_input_tables(
        tmp_path, documents=tables["documents"] + INJECTED_DOCS, labels=tables["labels"]
    )
    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "score", "copies", "ids"
    )
    ids_by_stage = [[doc_id for (doc_id,) in collect_tuples(docs.select("doc_id"))]]
    input_schemas = []
    for _, stage in corpus_pipeline.STAGES:
        input_schemas.append(docs.dtypes)
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_tuples(docs.select("doc_id"))]
        )

    (
        input_ids,
        non_toxic_ids,
        identified_ids,
        deduplicated_ids,
        mixed_ids,
        encoded_ids,
    ) = ids_by_stage
    assert all(schema == input_schemas[0] for schema in input_schemas)
    assert set(input_ids) - set(non_toxic_ids) == {*range(0, 400, 7), 1001}
    assert set(non_toxic_ids) - set(identified_ids) == {1002, 1003, 1004}
    assert (
        set(identified_ids) - set(deduplicated_ids) == {1006, 1007}
        and deduplicated_ids.count(1005) == 1
    )
    assert set(mixed_ids) < set(deduplicated_ids) and len(mixed_ids) > len(
        set(mixed_ids)
    )
    assert sorted(encoded_ids, key=str) == sorted(mixed_ids, key=str)


@pytest.mark.parametrize(
    "documents, kept", [([], []), ([(1, "Only one"), (2, None)], [(1, 2)])]
)
def test_pipeline_runs_without_labels(spark, tmp_path, documents, kept):
    result = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, documents=documents)
    )
    assert collect_tuples(result.select("doc_id", "n_tokens")) == kept


def test_pipeline_runs_on_shared_mount(on_shared_mount, tmp_path):
    data_dir = write_input_tables(
        tmp_path, documents=[(1, "Only one"), (2, "Only one")]
    )
    result = corpus_pipeline.run(on_shared_mount, data_dir)
    assert collect_tuples(result.select("doc_id", "n_tokens")) == [(1, 2)]
    assert all(f"{tmp_path}/mount/" in file for file in result.inputFiles())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = with_conflicting_columns(
        spark.range(50_000).selectExpr("nullif(id, 7) AS key")
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("key % 10 = 0"), "key"
    )
    assert (
        candidates_df.columns == df.columns
        and unmatched_df.filter("key % 10 = 0").isEmpty()
    )
    assert candidates_df.count() == 50_000 - unmatched_df.count() < 5010
