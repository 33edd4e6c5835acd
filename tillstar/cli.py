"""The command line. Each command is one job, for a scheduler or a person to start."""

import argparse
import json
import logging
import sys
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstar.plans.bronze import MixedLoadsError, bronze_table, load_bronze
from tillstar.plans.bronze_append import append_new_files
from tillstar.plans.catalog_build import build_catalog_layers, named_star
from tillstar.plans.cleaning import CleaningRules, MissingColumnsError
from tillstar.plans.erasure import erase_dormant_accounts
from tillstar.plans.gold import GoldRules, build_gold
from tillstar.plans.month_end import export_sales, superseded_exports
from tillstar.plans.rebuild import STAGES, UnfinishedRebuildError, rebuild
from tillstar.plans.refresh import refresh
from tillstar.plans.repair import replay_repairs
from tillstar.plans.silver import build_star
from tillstar.quality.landing import audit_folder, quarantine_malformed
from tillstar.quality.star import DataQualityError
from tillstar.reports import REPORTS, run_report
from tillstar.session import build_session
from tillstar.sources.folder import Folder
from tillstar.sources.inputs import Star, read_table_stream
from tillstar.sources.landing import LandingFolder
from tillstar.sources.tables import SchemaChangeError, Table
from tillstar.sources.warehouse import LAYERS, Warehouse
from tillstar.streaming import alerts, dashboard, facts, ingest, to_gold

STREAMS = {
    "deduplicate": facts.start_deduplication,
    "upsert": facts.start_fact_upsert,
    "weekly-sales": dashboard.start_weekly_sales,
    "top-customers": dashboard.start_top_customers,
    "delay-alerts": alerts.start_delay_alerts,
    "returns": alerts.start_return_matching,
}
# Failures whose message says all that an operator needs.
_USER_FACING_ERRORS = (
    DataQualityError,
    FileNotFoundError,
    MissingColumnsError,
    MixedLoadsError,
    SchemaChangeError,
    UnfinishedRebuildError,
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        options.run(
            Warehouse(build_session(options.master), options.root, options.name),
            options,
        )
    except _USER_FACING_ERRORS as error:
        print(f"tillstar: {error}", file=sys.stderr)
        return 1
    return 0


def _rebuild(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Build bronze, silver and gold anew from the landed files, or resume doing so."""
    report = rebuild(
        warehouse,
        LandingFolder(warehouse.spark, options.landing),
        by_name=options.by_name,
        cleaning=_build_cleaning_rules(options),
        gold=_build_gold_rules(options),
        fail_on_findings=options.fail_on_findings,
        stop_after=options.stop_after,
        resume=not options.start_over,
    )
    _print_json(report)


def _bronze(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Replace bronze with the landed files."""
    table = load_bronze(
        warehouse, LandingFolder(warehouse.spark, options.landing), options.by_name
    )
    _print_json({"bronze_rows": table.read().count()})


def _silver(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Replace the star with one built from all of bronze."""
    _print_json(
        build_star(
            warehouse, _read_bronze(warehouse, options), _build_cleaning_rules(options)
        )
    )


def _gold(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Replace the gold tables with those of the saved star."""
    star = (
        named_star(warehouse.spark, options.star) if options.star else warehouse.star()
    )
    _print_json(build_gold(warehouse, star, _build_gold_rules(options)))


def _catalog(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Build silver and gold as managed tables of the catalog, from a bronze table there."""
    layers = warehouse.as_catalog(options.format)
    bronze = options.bronze or layers.table("bronze", "raw_orders").name
    _print_json(
        build_catalog_layers(
            layers, bronze, _build_cleaning_rules(options), _build_gold_rules(options)
        )
    )


def _erase(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Erase the names and addresses of dormant accounts from the managed tables of all layers."""
    rules = _build_cleaning_rules(options), _build_gold_rules(options)
    erased = erase_dormant_accounts(
        warehouse.as_catalog(options.format), options.days, *rules
    )
    _print_json({"erased_accounts": erased})


def _repair(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Bring values written in other known formats into a star that was built from all of bronze."""
    _print_json(
        {
            "repaired_lines": replay_repairs(
                warehouse, _read_bronze(warehouse, options)
            ).count()
        }
    )


def _audit(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show odd headers and quarantine malformed records, without loading the files."""
    landing = LandingFolder(warehouse.spark, options.landing)
    files = landing.read()
    odd = audit_folder(landing, files).filter("status != 'ok'").drop("cleaned_header")
    odd.show(options.rows, truncate=40)
    quarantine_malformed(warehouse, files.records).show(options.rows, truncate=40)


def _append(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Add the landed files that were not loaded before to bronze."""
    new_files = append_new_files(
        warehouse, LandingFolder(warehouse.spark, options.landing)
    )
    _print_json({"new_files": new_files})


def _watch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Add files to bronze as they arrive."""
    landing = LandingFolder(warehouse.spark, options.landing)
    ingest.start_file_ingest(warehouse, landing, every=options.every).awaitTermination()


def _live(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Carry files through bronze and silver into gold as they arrive."""
    landing = LandingFolder(warehouse.spark, options.landing)
    rules = _build_cleaning_rules(options), _build_gold_rules(options)
    to_gold.start_landing_to_gold(
        warehouse, landing, options.every, *rules
    ).awaitTermination()


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge new bronze loads into the star, and bring gold up to date."""
    _print_json(
        refresh(warehouse, _read_bronze(warehouse, options), _build_gold_rules(options))
    )


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Keep a table current from a folder in which bronze rows arrive as Parquet files."""
    spark = warehouse.spark
    start = STREAMS[options.job]
    # A stream sees the batches of a table that were published at its start, so it starts anew.
    while options.every and Table(Folder(spark, options.source)).exists():
        start(warehouse, read_table_stream(spark, options.source)).awaitTermination()
        pause = "SELECT unix_millis(timestamp_seconds(0) + CAST(? AS INTERVAL)) / 1000"
        time.sleep(spark.sql(pause, [options.every]).first()[0])
    start(
        warehouse, read_table_stream(spark, options.source), every=options.every
    ).awaitTermination()


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Save reports as gold tables, and show their first rows."""
    for name in options.reports:
        run_report(warehouse, name).show(options.rows)


def _export(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Write the wide sales rows as one CSV folder per month."""
    print(export_sales(warehouse, warehouse.star()))


def _show(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Print a table's schema, size and first rows."""
    rows = warehouse.table(options.layer, options.table).read()
    rows.printSchema()
    print(f"{rows.count()} rows")
    rows.show(options.rows)


def _superseded(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """List the folders and notes of replaced writes, which may be expired."""
    of_tables = (
        path for table in warehouse.tables().values() for path in table.superseded()
    )
    for path in (*of_tables, *superseded_exports(warehouse)):
        print(path)


def _read_bronze(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    if options.bronze:
        return warehouse.spark.table(options.bronze)
    return bronze_table(warehouse).read()


def _build_cleaning_rules(options: argparse.Namespace) -> CleaningRules:
    return CleaningRules(options.fail_on_bad_dates, options.drop_non_finite)


def _build_gold_rules(options: argparse.Namespace) -> GoldRules:
    return GoldRules(options.one_row_per_key, options.latest_year_with_orders)


def _print_json(report: dict) -> None:
    print(json.dumps(report, indent=2))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillstar", description="A retail order warehouse on Spark."
    )
    parser.add_argument("--root", required=True, help="the warehouse's folder")
    parser.add_argument(
        "--name", help="also list the tables in the catalog, as <layer>_<name>.*"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("_")
        added = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    def flag(of: argparse.ArgumentParser, name: str, meaning: str) -> None:
        of.add_argument(name, action="store_true", help=meaning)

    landing, drift, cleaning, gold, timing, preview, source, managed = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    source.add_argument(
        "--bronze", metavar="TABLE", help="read this catalog table as bronze"
    )
    managed.add_argument(
        "--format", default="parquet", help="the format of managed tables"
    )
    landing.add_argument("landing", help="the folder of order CSV files")
    flag(drift, "--by-name", "also load files with reordered, missing or added columns")
    flag(cleaning, "--fail-on-bad-dates", "stop at a date that does not read")
    flag(cleaning, "--drop-non-finite", "leave out lines with NaN or infinite numbers")
    flag(
        gold, "--one-row-per-key", "keep repeated dimension keys from multiplying lines"
    )
    flag(
        gold,
        "--latest-year-with-orders",
        "rank customers in the last year that has orders",
    )
    timing.add_argument(
        "--every", help="keep running at an interval, such as '1 minute'"
    )
    preview.add_argument("--rows", type=int, default=20, help="how many rows to show")

    rebuilding = command(_rebuild, landing, drift, cleaning, gold)
    flag(
        rebuilding, "--fail-on-findings", "stop before gold if silver fails validation"
    )
    flag(rebuilding, "--start-over", "do not resume an unfinished rebuild")
    rebuilding.add_argument(
        "--stop-after", choices=STAGES, help="leave later stages for next time"
    )
    command(_bronze, landing, drift)
    command(_silver, cleaning, source)
    command(_gold, gold).add_argument(
        "--star",
        nargs=4,
        metavar=Star._fields,
        help="read these catalog tables as silver",
    )
    command(_catalog, source, managed, cleaning, gold)
    command(_erase, managed, cleaning, gold).add_argument(
        "--days",
        type=int,
        default=730,
        help="how long an account may go without a load",
    )
    command(_repair, source)
    command(_audit, landing, preview)
    command(_append, landing)
    command(_watch, landing, timing)
    command(_live, landing, timing, cleaning, gold)
    command(_refresh, gold, source)

    streaming = command(_stream, timing)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "source", help="the watched folder, with at least one file in it"
    )

    reporting = command(_report, preview)
    reporting.add_argument("reports", nargs="+", choices=REPORTS, metavar="report")
    reporting.formatter_class = argparse.RawDescriptionHelpFormatter
    reporting.epilog = "\n".join(
        f"{name:23}{report.purpose}" for name, report in REPORTS.items()
    )

    showing = command(_show, preview)
    showing.add_argument("layer", choices=LAYERS)
    showing.add_argument("table")
    command(_export)
    command(_superseded)
    return parser
