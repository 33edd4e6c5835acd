"""Resumable full rebuild of the bronze, silver and gold layers from the landing files."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.summaries import union_by_name
from tillstar.plans.bronze import bronze_table, landed_files, load_bronze
from tillstar.plans.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    valid_sales_lines,
)
from tillstar.plans.gold import (
    GOLD_TABLES,
    DEFAULT_GOLD_RULES,
    PROFITABILITY_TABLE,
    GoldRules,
    build_gold,
)
from tillstar.plans.gold_refresh import note_gold_is_current
from tillstar.plans.silver import DIMENSIONS, silver_tables, write_silver
from tillstar.quality.star import check_star
from tillstar.sources.landing import LandingFolder
from tillstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Rebuild stages in execution order, mapped to the tables they write.
STAGES = {
    "bronze": [("bronze", "raw_orders")],
    "silver_dimensions": [("silver", name) for name in DIMENSIONS],
    "silver_fact": [("silver", "fact_orders")],
    "silver_validation": [],
    "gold": [("gold", name) for name in GOLD_TABLES],
}


class UnfinishedRebuildError(ValueError):
    """Raised when an unfinished rebuild is resumed with a different source or rules."""


def rebuild(
    warehouse: Warehouse,
    landing: LandingFolder,
    *,
    by_name: bool = False,
    cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    gold: GoldRules = DEFAULT_GOLD_RULES,
    fail_on_findings: bool = False,
    stop_after: str | None = None,
    resume: bool = True,
) -> dict:
    """Run the stages in order, each reading persisted upstream tables, and return the report.

    Each completed stage is checkpointed in the warehouse. If the previous rebuild failed or ended
    early through ``stop_after``, this run continues from its checkpoint unless ``resume`` is false.
    Resuming with a different folder or rules raises ``UnfinishedRebuildError``. Gold runs last, so
    it is never built from an incomplete silver layer.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(
            f"unknown stage {stop_after!r}; expected one of {list(STAGES)}"
        )

    def run_stage(stage: str) -> dict:
        if stage == "bronze":
            return {
                "bronze_columns": load_bronze(warehouse, landing, by_name)
                .read()
                .columns
            }
        if stage == "silver_validation":
            return {"validation": check_star(warehouse.star(), fail_on_findings)}
        if stage == "gold":
            gold_report = build_gold(warehouse, warehouse.star(), gold)
            note_gold_is_current(warehouse)
            return gold_report
        lines = valid_sales_lines(bronze_table(warehouse).read(), cleaning)
        warehouse.check("silver", silver_tables(lines))
        write_silver(warehouse, lines, *(name for _, name in STAGES[stage]))
        return {}

    source = {"landing": landing.folder.uri, "by_name": by_name}
    arguments = source | asdict(cleaning) | asdict(gold)
    warehouse.create_layers()
    journal = warehouse.journal("rebuild")
    report = journal.latest()
    if not resume or not report or "gold" in report["finished_in_run"]:
        report = {"run": 0, "finished_in_run": {}}
    if report["finished_in_run"] and report.get("arguments") != arguments:
        raise UnfinishedRebuildError(
            f"the unfinished rebuild began with {report.get('arguments')}, not {arguments};"
            " repeat those arguments or start over"
        )
    report["arguments"] = arguments
    report["run"] += 1
    journal.record(report)

    for stage in STAGES:
        if stage not in report["finished_in_run"]:
            log.info("run %d: stage %s", report["run"], stage)
            report |= run_stage(stage)
            report["finished_in_run"][stage] = report["run"]
            journal.record(report)
        if stage == stop_after:
            return report

    row_counts = rebuilt_tables(warehouse).collect()
    report["row_counts"] = {
        f"{row.layer}.{row.table_name}": row.row_count for row in row_counts
    }
    log.info("rebuild finished: %s", report)
    return report


def rebuilt_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count and run number of each table completed by the latest rebuild."""
    completed_stages = warehouse.journal("rebuild").latest()["finished_in_run"]
    row_counts = (
        warehouse.table(layer, name)
        .read()
        .select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(run_number).alias("written_in_run"),
        )
        for stage, run_number in completed_stages.items()
        for layer, name in STAGES[stage]
    )
    return union_by_name(*row_counts)


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all twelve tables from the order files, and return the profitability table."""
    with Warehouse.on_trial(spark) as warehouse:
        rebuild(warehouse, landed_files(spark, data_dir))
        return warehouse.table("gold", PROFITABILITY_TABLE).read()


def full_rebuild_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a rebuild partway through silver, resume it, and report which run wrote each table."""
    landing = landed_files(spark, data_dir)
    with Warehouse.on_trial(spark) as warehouse:
        rebuild(warehouse, landing, stop_after="silver_dimensions")
        rebuild(warehouse, landing)
        return rebuilt_tables(warehouse)
