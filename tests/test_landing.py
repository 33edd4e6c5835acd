"""Tests for order file ingestion and auditing, using Python's CSV reader as the reference."""

import csv
import io
import os
import random
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from tests.awkward import make_edge_case_files
from tests.compare import assert_same_rows, query, collect_tuples
from tests.made_up import (
    HEADER,
    to_csv_text,
    fields_of,
    write_landing_files,
    make_orders_csv,
    make_bronze_row,
)
from tillstar.plans import bronze
from tillstar.plans.bronze_append import (
    append_new_files,
    bronze_append_new_files,
    ledger_report,
)
from tillstar.quality.landing import landing_header_audit, landing_malformed_records
from tillstar.schemas import STANDARD_HEADER
from tillstar.session import temporary_settings
from tillstar.sources.inputs import read_table
from tillstar.sources.landing import MAX_WHOLE_FILE_BYTES, LandingFolder
from tillstar.streaming.ingest import start_file_ingest, stream_bronze_file_ingest


class ParsedFile(NamedTuple):
    name: str
    content: str
    header: tuple[str, ...]
    records: list[list[str]]


def parse_file(name, content):
    text = io.StringIO(content.removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(text) if record] or [[]]
    return ParsedFile(
        name, content, tuple("_".join(n.strip().split(" ")) for n in header), records
    )


def rows_by_name(file):
    """Yield the 21 standard column values, extra fields and file name for each record."""
    for record in file.records:
        values = {name: value for name, value in zip(file.header, record) if value}
        extras = [
            f"{name}={text}"
            for name, text in values.items()
            if name not in STANDARD_HEADER
        ]
        yield *map(values.get, STANDARD_HEADER), "|".join(extras) or None, file.name


def standard_rows(files):
    standard_files = (file for file in files if file.header == STANDARD_HEADER)
    return [
        (*row[:-2], file.name) for file in standard_files for row in rows_by_name(file)
    ]


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(data_dir):
    files_sql = (
        "SELECT file_name, content FROM landing_files ORDER BY modified_at, file_name"
    )
    return [parse_file(*row) for row in query(data_dir, files_sql)]


@pytest.mark.parametrize("load", [bronze.bronze_csv_ingest, stream_bronze_file_ingest])
def test_files_with_the_standard_header_load_unchanged(spark, data_dir, files, load):
    assert_same_rows(load(spark, data_dir), standard_rows(files))


@pytest.mark.parametrize("load", [bronze.bronze_csv_ingest, stream_bronze_file_ingest])
def test_files_load_on_cluster_storage(on_cluster_storage, awkward_dir, load):
    loaded_df = load(on_cluster_storage, awkward_dir)
    assert all(path.startswith("viewfs:") for path in loaded_df.inputFiles())
    assert_same_rows(
        loaded_df,
        standard_rows(parse_file(*file) for file in make_edge_case_files().items()),
    )


def test_subfolders_and_hidden_files_are_not_loaded(warehouse, landing):
    os.mkdir(f"{landing.folder.path}/archive")
    write_landing_files(
        landing,
        **dict.fromkeys(
            ["a", "archive/b", "_c", ".d"], make_orders_csv(make_bronze_row())
        ),
    )
    loaded_df = bronze.load_bronze(warehouse, landing).read()
    assert collect_tuples(loaded_df.select("file_name")) == [("a.csv",)]


def test_schema_drift_ingest_maps_columns_by_name(spark, data_dir, files):
    valid_files = (file for file in files if len(set(file.header)) == len(file.header))
    expected = [row for file in valid_files for row in rows_by_name(file)]
    assert_same_rows(bronze.bronze_schema_drift_ingest(spark, data_dir), expected)


def test_header_audit(spark, data_dir, files):
    expected = []
    for name, _, header, _ in files:
        missing = [column for column in STANDARD_HEADER if column not in header]
        extra = [column for column in header if column not in STANDARD_HEADER]
        header_issues = {
            "empty": not header,
            "clash": len(set(header)) < len(header),
            "missing": missing,
            "extra": extra,
            "reordered": header != STANDARD_HEADER,
        }
        status = next(filter(header_issues.get, header_issues), "ok")
        expected.append(
            (name, len(header), *map("|".join, (header, missing, extra)), status)
        )
    assert_same_rows(landing_header_audit(spark, data_dir), expected)


def test_malformed_records(spark, data_dir, files):
    expected = []
    for name, _, header, records in files:
        for record in records:
            if len(record) != len(header):
                problem = "short" if len(record) < len(header) else "long"
                expected.append(
                    (name, record[0] or None, len(header), len(record), problem)
                )
    assert_same_rows(landing_malformed_records(spark, data_dir), expected)


def test_ledger_records_status_of_each_file(spark, data_dir, files):
    first_file_by_content, expected = {}, []
    for name, content, header, records in files:
        if header != STANDARD_HEADER:
            expected.append((name, "rejected", None, 0))
        elif first_file_by_content.setdefault(content, name) != name:
            expected.append((name, "copy", first_file_by_content[content], 0))
        else:
            expected.append((name, "loaded", None, len(records)))
    assert_same_rows(bronze_append_new_files(spark, data_dir), expected)


@pytest.mark.parametrize("streamed", [False, True])
def test_splitting_large_files_across_tasks_preserves_records(
    spark, warehouse, tmp_path, awkward_dir, streamed
):
    landing = LandingFolder(spark, str(tmp_path / "landing"), whole_file_bytes=300)
    landing.deliver(read_table(spark, awkward_dir, "landing_files"))
    multiline_csv = make_orders_csv(
        *(make_bronze_row(row_id=str(n), city='a\n\n"b"\r\n' * n) for n in range(12))
    )
    write_landing_files(landing, long=multiline_csv)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        if streamed:
            start_file_ingest(warehouse, landing).awaitTermination()
        else:
            bronze.load_bronze(warehouse, landing)
    files = [
        parse_file(*file)
        for file in (make_edge_case_files() | {"long.csv": multiline_csv}).items()
    ]
    assert_same_rows(
        bronze.loaded_records(bronze.bronze_table(warehouse)), standard_rows(files)
    )


def read_with_both_readers(spark, folder, contents):
    """Yield (records, file names grouped by digest) for the whole-file and split readers."""
    for whole_file_bytes in (MAX_WHOLE_FILE_BYTES, 0):
        landing = write_landing_files(
            LandingFolder(spark, str(folder), whole_file_bytes), **contents
        )
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
            files = landing.read()
            digest_groups_df = files.headers.groupBy("digest").agg(
                F.sort_array(F.collect_set("file_name"))
            )
            records_df = files.records.select("file_name", "header", "record")
            yield collect_tuples(records_df), collect_tuples(
                digest_groups_df.drop("digest")
            )


def test_whole_file_and_split_readers_match_on_records_and_duplicates(spark, tmp_path):
    # These files deliberately contain malformed quoting.
    plain = "a,b\r\n" * 20
    bare_quote = 'Monitor 24" wide,"x\ny"\n'
    contents = {
        "one_bare": plain + bare_quote + plain,
        "two_bare": bare_quote + plain + bare_quote + plain,
        "many_bare": bare_quote * 15,
        "unclosed": plain + '"x\ny","open\n' + plain + 'c,""\n',
        "plain": plain,
        "copy": plain,
        "marked": "\ufeff" + plain,
        "no_break": plain[:-2],
        "half_a_break": plain[:-1],
        "marked_half_a_break": "\ufeff" + plain[:-1],
    }
    for seed in range(12):
        contents[f"random_{seed}"] = "".join(
            random.Random(seed).choices('"",,\n\n\raé', k=500)
        )
    for whole_file_rows, split_rows in zip(
        *read_with_both_readers(spark, tmp_path, contents)
    ):
        assert_same_rows(split_rows, whole_file_rows)


def test_large_file_with_unescaped_quotes_loads_without_data_loss(warehouse, landing):
    record_template = (
        ",".join(
            fields_of(make_bronze_row(row_id="{}", product_name="{}", city="Elm" * 70))
        )
        + "\n"
    )
    product_names = {0: 'Monitor 24" wide', 50: '"Two\nlines"'}
    records = (
        record_template.format(n, product_names.get(n % 100, "Pad"))
        for n in range(110_000)
    )
    content = make_orders_csv() + "".join(records)
    assert len(content) > MAX_WHOLE_FILE_BYTES
    loaded_df = bronze.load_bronze(
        warehouse, write_landing_files(landing, large=content)
    ).read()
    counts_df = loaded_df.groupBy("Product_Name", "Profit").agg(
        F.count_distinct("Row_ID"), F.count("*")
    )
    expected = {'Monitor 24" wide': 1100, "Two\nlines": 1100, "Pad": 107_800}
    assert_same_rows(
        counts_df, [(name, "20", count, count) for name, count in expected.items()]
    )


def test_drops_extra_fields_and_preserves_nul_characters(warehouse, landing):
    # These records are deliberately corrupted.
    records = [["1", "", 'a,"b"', *"x" * 21_000], ["\0", 'a\0"b\0', "\0\0,", '\0"']]
    content = to_csv_text([HEADER, *records])
    loaded_df = bronze.loaded_records(
        bronze.load_bronze(warehouse, write_landing_files(landing, odd=content))
    )
    assert_same_rows(loaded_df, standard_rows([parse_file("odd.csv", content)]))


def test_append_reads_only_new_files_regardless_of_mtime(warehouse, landing):
    orders = {name: make_orders_csv(make_bronze_row(row_id=name)) for name in "abcd"}
    append_new_files(warehouse, write_landing_files(landing, a=orders.pop("a")))
    # Corrupt the checksum sidecar so the file can still be listed but fails on read.
    Path(landing.folder.path, ".a.csv.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + b"oops"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        landing.read().records.count()

    os.utime(
        f"{write_landing_files(landing, **orders, e=orders['d']).folder.path}/b.csv",
        (1, 1),
    )
    assert append_new_files(warehouse, landing, files_per_batch=3) == 4
    row_counts = dict(
        collect_tuples(ledger_report(warehouse).select("file_name", "bronze_rows"))
    )
    assert row_counts == {f"{name}.csv": int(name != "e") for name in "abcde"}


def test_stream_loads_bracketed_file_names_without_duplicates(warehouse, landing):
    names = ["plain", "orders [1]", "orders [2]"]
    write_landing_files(
        landing, **dict.fromkeys(names, make_orders_csv(make_bronze_row()))
    )
    start_file_ingest(warehouse, landing).awaitTermination()
    loaded_df = bronze.bronze_table(warehouse).read().select("file_name")
    assert_same_rows(loaded_df, [[f"{name}.csv"] for name in names])


def test_detects_duplicate_large_files(spark, warehouse, tmp_path):
    first_row = make_bronze_row()
    second_row = make_bronze_row(row_id="2")
    landing = LandingFolder(spark, str(tmp_path / "landing"), whole_file_bytes=10)
    append_new_files(
        warehouse,
        write_landing_files(landing, a=make_orders_csv(first_row, second_row)),
    )
    write_landing_files(
        landing,
        b=make_orders_csv(first_row, second_row),
        c=make_orders_csv(second_row, first_row),
    )
    append_new_files(warehouse, landing)
    statuses = dict(
        collect_tuples(ledger_report(warehouse).select("file_name", "status"))
    )
    assert statuses == {"a.csv": "loaded", "b.csv": "copy", "c.csv": "loaded"}


def test_full_load_overwrites_table_and_logs_rejected_files(
    spark, warehouse, landing, caplog
):
    bronze.bronze_table(warehouse).overwrite(spark.range(5))
    write_landing_files(
        landing,
        a=make_orders_csv(make_bronze_row()),
        b=make_orders_csv(make_bronze_row()),
        c="A B, A_B\n1,2\n",
        d="",
    )
    loaded_df = bronze.load_bronze(warehouse, landing).read()

    assert loaded_df.select("_ingest_timestamp").distinct().count() == 1
    paths = [[f"{landing.folder.uri}/{name}.csv"] for name in "ab"]
    assert_same_rows(loaded_df.select("_source_file"), paths)
    assert "1 file(s) as clash, such as c.csv: A_B" in caplog.text
    assert "1 file(s) as empty, such as d.csv" in caplog.text


def test_append_is_idempotent_after_ledger_write_failure(
    warehouse, landing, failing_write
):
    append_new_files(
        warehouse, write_landing_files(landing, a=make_orders_csv(make_bronze_row()))
    )
    failing_write("file_ledger")
    with pytest.raises(OSError):
        append_new_files(
            warehouse,
            write_landing_files(
                landing, b=make_orders_csv(make_bronze_row(row_id="2"))
            ),
        )

    assert (
        append_new_files(
            warehouse,
            write_landing_files(
                landing, c=make_orders_csv(make_bronze_row(row_id="3"))
            ),
        )
        == 2
    )
    table = bronze.bronze_table(warehouse)
    assert_same_rows(table.read().select("Row_ID"), [["1"], ["2"], ["3"]])
    writes_before = table.writes()
    assert append_new_files(warehouse, landing) == 0
    assert table.writes() == writes_before


def test_mixing_load_modes_raises_conflict_error(warehouse, landing):
    start_file_ingest(warehouse, landing).awaitTermination()
    with pytest.raises(bronze.MixedLoadsError, match="that the file stream filled"):
        append_new_files(warehouse, landing)
    bronze.load_bronze(warehouse, landing)
    for incremental_loader in (append_new_files, start_file_ingest):
        with pytest.raises(bronze.MixedLoadsError, match="that a full load filled"):
            incremental_loader(warehouse, landing)


def test_loads_file_that_arrives_during_listing(warehouse, landing, monkeypatch):
    def add_late_file_and_list_names():
        return LandingFolder.names(
            write_landing_files(landing, late=make_orders_csv(make_bronze_row()))
        )

    monkeypatch.setattr(landing, "names", add_late_file_and_list_names)
    append_new_files(warehouse, landing)
    assert collect_tuples(ledger_report(warehouse)) == [("late.csv", "loaded", None, 1)]


def test_stream_recovers_from_failure_and_loads_files_with_old_mtime(
    warehouse, landing, failing_write
):
    failing_write("raw_orders", after=True)
    with pytest.raises(Exception, match="the job was stopped"):
        start_file_ingest(
            warehouse,
            write_landing_files(landing, a=make_orders_csv(make_bronze_row())),
        ).awaitTermination()

    write_landing_files(
        landing, b=make_orders_csv(make_bronze_row(row_id="2")), c="Other\n1\n"
    )
    os.utime(f"{landing.folder.path}/b.csv", (1, 1))
    start_file_ingest(warehouse, landing).awaitTermination()
    assert_same_rows(
        bronze.bronze_table(warehouse).read().select("Row_ID"), [["1"], ["2"]]
    )
    rejected_df = warehouse.table("bronze", "files_set_aside").read()
    assert collect_tuples(rejected_df.select("file_name", "status")) == [
        ("c.csv", "missing")
    ]
