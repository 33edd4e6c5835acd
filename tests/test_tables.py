"""Tests for table writes: schema enforcement, atomicity, partitions and catalog registration."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_tuples
from tillstar.session import run_concurrently, clone_session, temporary_settings
from tillstar.sources.scratch import (
    materialize,
    get_checkpoint_root,
    short_lived_scratch,
)
from tillstar.sources.tables import SchemaChangeError
from tillstar.sources.warehouse import Warehouse


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "numbers")


def ids(df):
    return sorted(row_id for (row_id,) in collect_tuples(df.select("id")))


def id_bucket():
    return F.expr("string(id DIV 10)")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="silver/numbers"):
        table.read()


def test_schema_change_raises_with_column_diff_unless_allowed(spark, table):
    table.overwrite(spark.range(2))
    changed_df = spark.range(3).selectExpr("string(id) AS id", "1 AS added")
    diff_pattern = r"id \(bigint -> string\), added \(absent -> int\)"
    for write in (table.overwrite, table.append):
        with pytest.raises(SchemaChangeError, match=diff_pattern):
            write(changed_df)
    assert ids(table.read()) == [0, 1]
    assert (
        table.overwrite(changed_df, allow_schema_change=True).read().dtypes
        == changed_df.dtypes
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.overwrite(
            spark.range(99).selectExpr("if(id < 90, id, raise_error('lost')) AS id")
        )
    assert ids(table.read()) == [0, 1]


def test_self_overwrite_preserves_reader_snapshot(spark, table):
    snapshot_df = table.overwrite(spark.range(2)).read()
    table.overwrite(snapshot_df.selectExpr("id + 5 AS id"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [5, 6])


def test_append_with_same_batch_id_does_not_duplicate_rows(spark, table):
    table.append(spark.range(2), batch=0).append(spark.range(5, 6), batch=1)
    table.append(spark.range(5, 7), batch=1).append(spark.range(1)).append(
        spark.range(1)
    )
    assert ids(table.read()) == [0, 0, 0, 1, 5, 6]


def test_only_specified_partitions_are_replaced_or_cleared(spark, table):
    original_partitions = table.overwrite(spark.range(0, 30, 5), id_bucket()).parts()
    table.replace_parts(spark.range(1, 40, 10), id_bucket(), ["1", "3"])
    table.replace_parts(spark.range(0), id_bucket(), ["2"])
    assert ids(table.read()) == [0, 5, 11, 31]
    assert ids(table.read(["1"])) == [11]
    assert table.parts()["0"] == original_partitions["0"]


def test_replacing_partitions_of_unpartitioned_table_raises(spark, table):
    with pytest.raises(ValueError, match="not kept in parts"):
        table.overwrite(spark.range(30)).replace_parts(
            spark.range(1), id_bucket(), ["0"]
        )


def test_superseded_paths_are_listed_but_not_deleted(spark, table):
    (first_version_dir,) = table.overwrite(spark.range(1)).parts().values()
    table.overwrite(spark.range(2))
    Path(table.folder.path, "3-underway").mkdir()
    expected = [
        f"{table.folder.path}/{name}"
        for name in (first_version_dir, "_published/0000000001.json")
    ]
    assert table.superseded() == expected
    assert all(Path(path).exists() for path in expected)


def test_catalog_stays_in_sync_for_every_write_mode(spark, tmp_path):
    root = str(tmp_path / "it's [new] 100%")
    for _ in range(2):
        Warehouse(spark, root, "shop").create_layers()
    table = Warehouse(spark, root, "shop").table("gold", "numbers")

    table.overwrite(spark.range(0), id_bucket())
    assert ids(spark.table("gold_shop.numbers")) == []
    table.overwrite(spark.range(9, 11), id_bucket()).replace_parts(
        spark.range(1), id_bucket(), ["0"]
    )
    assert ids(spark.table("gold_shop.numbers")) == [0, 10]
    table.overwrite(spark.range(1)).append(spark.range(7, 8))
    assert ids(spark.table("gold_shop.numbers")) == [0, 7]
    table.overwrite(spark.range(1).toDF("Sub-Category"), allow_schema_change=True)
    assert spark.table("gold_shop.numbers").columns == ["Sub-Category"]


def test_invalid_warehouse_name_or_layer_raises(spark, warehouse):
    with pytest.raises(ValueError, match="letters, digits and underscores"):
        Warehouse(spark, warehouse.root.path, "a; b")
    with pytest.raises(ValueError, match="unknown layer"):
        warehouse.table("platinum", "numbers")


def test_tables_and_journal_persist_across_sessions(spark, warehouse, table):
    table.overwrite(spark.range(1))
    for step in range(11):
        warehouse.journal("job").record({"step": step})
    reopened = Warehouse(spark.newSession(), warehouse.root.path)
    assert list(reopened.tables()) == ["silver.numbers"]
    assert reopened.journal("job").latest() == {"step": 10}


def test_scratch_tables_are_written_under_checkpoint_root(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_checkpoint_root(spark).removeprefix("file:") in file


def test_short_lived_scratch_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with short_lived_scratch(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert ids(scoped_df) == [0]
    assert not any(
        Path(urlparse(file).path).exists() for file in scoped_df.inputFiles()
    )
    assert ids(outer_df) == [0]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_cluster_accepts_checkpoint_dir_as_path_or_file_uri(
    spark, tmp_path, monkeypatch
):
    path_session, uri_session = (
        clone_session(spark, {"spark.checkpoint.dir": checkpoint_dir})
        for checkpoint_dir in (str(tmp_path), tmp_path.as_uri())
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert get_checkpoint_root(uri_session) == tmp_path.as_uri()
    assert get_checkpoint_root(path_session) == str(tmp_path)


def test_trial_warehouse_cleans_up_catalog_but_keeps_data_readable(spark):
    with Warehouse.on_trial(spark) as warehouse:
        saved_df = warehouse.save("gold", "numbers", spark.range(2))
        assert spark.catalog.tableExists(f"gold_{warehouse.name}.numbers")
    assert ids(saved_df) == [0, 1] and not spark.catalog.databaseExists(
        f"gold_{warehouse.name}"
    )


def test_temporary_settings_are_reverted_on_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.openCostInBytes": "1k",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    with pytest.raises(KeyError), temporary_settings(spark, settings):
        raise KeyError
    assert {key: spark.conf.get(key) for key in settings} == original_settings
