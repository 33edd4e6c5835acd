"""Tests for the CLI and for running every registered report on a persisted warehouse."""

import json
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.made_up import (
    HEADER,
    make_bronze_df,
    to_csv_text,
    fields_of,
    write_landing_files,
    make_orders_csv,
    make_bronze_row,
)
from tillstar.cli import main
from tillstar.plans.bronze import bronze_table
from tillstar.plans.gold import build_gold
from tillstar.plans.silver import build_star
from tillstar.reports import REPORTS, run_report
from tillstar.sources.inputs import Star, read_table


@pytest.fixture
def run(warehouse, capsys):
    def run_cli(*args):
        assert main(["--root", warehouse.root.path, *args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_rebuild_then_query_and_export(spark, run, landing):
    write_landing_files(
        landing,
        orders=make_orders_csv(
            make_bronze_row(), make_bronze_row(row_id="2", product_name="Pad")
        ),
    )
    report = json.loads(
        run("--name", "demo", "rebuild", landing.folder.path, "--one-row-per-key")
    )
    assert report["kpis"]["total_revenue"] == 200
    assert spark.table("gold_demo.fact_sales").count() == 2

    assert "2 rows" in run("show", "silver", "dim_products")
    assert "Paper" in run("report", "lowest_margins")
    assert list(Path(run("export").strip()).glob("report_month=2023-01/*.csv"))
    assert run("superseded") == ""


def test_audit_then_build_each_layer(run, landing):
    reordered_csv = to_csv_text(
        [HEADER[::-1], fields_of(make_bronze_row())[::-1], ["stray"]]
    )
    landing_dir = write_landing_files(landing, orders=reordered_csv).folder.path
    audit_output = run("audit", landing_dir)
    assert "reordered" in audit_output and "short" in audit_output

    assert json.loads(run("bronze", landing_dir, "--by-name")) == {"bronze_rows": 2}
    assert json.loads(run("silver"))["rows_removed"] == 1
    assert json.loads(run("gold"))["kpis"]["total_revenue"] == 100


def test_incremental_append_and_refresh(run, landing):
    for batch_name, sales in (("monday", 5), ("tuesday", 8)):
        write_landing_files(
            landing, **{batch_name: make_orders_csv(make_bronze_row(sales=str(sales)))}
        )
        assert json.loads(run("append", landing.folder.path)) == {"new_files": 1}
        assert json.loads(run("refresh"))["kpis"]["total_revenue"] == sales
    assert "/gold/fact_sales/1-" in run("superseded")


def test_watched_files_feed_a_stream(run, warehouse, landing):
    run(
        "watch",
        write_landing_files(
            landing, orders=make_orders_csv(make_bronze_row())
        ).folder.path,
    )
    run("stream", "weekly-sales", bronze_table(warehouse).folder.path)
    assert "2023-01-02" in run("show", "gold", "agg_weekly_sales")


def test_streams_skip_rows_from_failed_loads(
    run, warehouse, landing, failing_write, monkeypatch
):
    write_landing_files(
        landing, orders=make_orders_csv(make_bronze_row(), make_bronze_row(row_id="2"))
    )
    for table in ("raw_orders", "file_ledger"):
        failing_write(table)
        with pytest.raises(OSError):
            run("append", landing.folder.path)

    def append_or_interrupt(seconds):
        assert seconds == 90
        write_landing_files(landing, late=make_orders_csv(make_bronze_row()))
        if json.loads(run("append", landing.folder.path))["new_files"]:
            return
        raise InterruptedError

    monkeypatch.setattr("tillstar.cli.time", SimpleNamespace(sleep=append_or_interrupt))
    with pytest.raises(InterruptedError):
        run(
            "stream",
            "weekly-sales",
            bronze_table(warehouse).folder.path,
            "--every",
            "90 seconds",
        )
    assert warehouse.table("gold", "agg_weekly_sales").read().first().line_count == 3


def test_builds_layers_from_catalog_tables(spark, run):
    make_bronze_df(
        spark, make_bronze_row(), make_bronze_row(sales="$1,200.50")
    ).createOrReplaceTempView("given")
    assert (
        json.loads(run("--name", "viewed", "silver", "--bronze", "given"))["fact_rows"]
        == 2
    )
    assert (
        json.loads(run("--name", "viewed", "repair", "--bronze", "given"))[
            "repaired_lines"
        ]
        == 1
    )
    star_tables = (f"silver_viewed.{name}" for name in Star._fields)
    assert (
        json.loads(run("gold", "--star", *star_tables))["kpis"]["total_revenue"]
        == 1300.5
    )
    run("--name", "managed", "catalog", "--bronze", "given", "--format", "orc")
    assert spark.table("gold_managed.fact_sales").count() == 2


def test_expected_errors_print_message_and_exit_nonzero(warehouse, capsys):
    assert main(["--root", warehouse.root.path, "refresh"]) == 1
    assert "no table has been written" in capsys.readouterr().err


def test_help_lists_report_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert "backlog                Per region and day" in capsys.readouterr().out


def test_every_report_runs_on_a_built_warehouse(spark, warehouse, sample_dir):
    bronze = bronze_table(warehouse).overwrite(
        read_table(spark, sample_dir, "raw_order_lines")
    )
    build_star(warehouse, bronze.read())
    build_gold(warehouse, warehouse.star())
    run_report(warehouse, "monthly_sketches")
    with ThreadPoolExecutor(6) as pool:
        results = dict(zip(REPORTS, pool.map(partial(run_report, warehouse), REPORTS)))
    assert [name for name, report_df in results.items() if report_df.isEmpty()] == []
