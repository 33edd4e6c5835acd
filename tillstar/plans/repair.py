"""Normalize dates and numbers in known alternate formats and backfill the affected lines."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import month_label
from tillstar.functions.parsing import parse_date, parse_number
from tillstar.operators.joins import lookup_group
from tillstar.plans.cleaning import (
    is_sale,
    valid_sales_lines,
    normalize_bronze,
    typed_lines,
)
from tillstar.plans.fact_merge import months_of
from tillstar.plans.silver import DIMENSIONS, SILVER_TABLES, order_fact, write_silver
from tillstar.schemas import FACT_ORDERS, RAW_DATE_COLUMNS
from tillstar.session import run_concurrently
from tillstar.sources.inputs import read_table
from tillstar.sources.scratch import materialize
from tillstar.sources.warehouse import Warehouse

REPAIR_LOG = "repair_log"

# Regexes for alternate source formats, mapped to replacements that produce the standard format.
_UNSIGNED_NUMBER_PATTERN = r"\d+(?:\.\d+)?"
_DATE_REPAIR_RULES = {
    r"(\d{4})-(\d\d)-(\d\d)": "$2/$3/$1",
    r"(\d\d?/\d\d?)/(\d\d)": "$1/20$2",
}
_AMOUNT_REPAIR_RULES = {
    rf"\$(-?{_UNSIGNED_NUMBER_PATTERN})": "$1",
    r"(-?\d+),(\d\d)": "$1.$2",
    rf"\(({_UNSIGNED_NUMBER_PATTERN})\)": "-$1",
}
_REPAIR_RULES_BY_COLUMN = {
    "order_date": _DATE_REPAIR_RULES,
    "ship_date": _DATE_REPAIR_RULES,
    "sales": _AMOUNT_REPAIR_RULES,
    "quantity": {rf"(-?{_UNSIGNED_NUMBER_PATTERN}) pcs": "$1"},
    "discount": {rf"(-?{_UNSIGNED_NUMBER_PATTERN})%": "$1E-2"},
    "profit": _AMOUNT_REPAIR_RULES,
}


def repaired_text(name: str) -> Column:
    """Convert a raw value to the standard format, or return null if no repair rule matches.

    The standard and alternate formats do not overlap, so values that already parse never change.
    """
    raw = F.col(name)
    text = F.when(raw.startswith("$"), F.replace(raw, F.lit(","))).otherwise(raw)
    rules = {
        rf"\A{pattern}\z": repl
        for pattern, repl in _REPAIR_RULES_BY_COLUMN[name].items()
    }
    normalized = F.coalesce(
        *(
            F.when(text.rlike(pattern), F.regexp_replace(text, pattern, repl))
            for pattern, repl in rules.items()
        )
    )
    return (
        F.when(parse_date(normalized).isNotNull(), normalized)
        if name in RAW_DATE_COLUMNS
        else normalized
    )


def _needs_repair() -> Column:
    return F.coalesce(*map(repaired_text, _REPAIR_RULES_BY_COLUMN)).isNotNull()


def with_repairs(bronze: DataFrame) -> DataFrame:
    """Repair bronze values, recording changes in ``repairs`` and originals in ``as_loaded``."""
    entries = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_text"),
            F.col(f"new_{name}").alias("new_value"),
        )
        for name in _REPAIR_RULES_BY_COLUMN
    )
    repaired_cols = {
        f"new_{name}": repaired_text(name) for name in _REPAIR_RULES_BY_COLUMN
    }
    output_cols = {
        "as_loaded": F.struct(*_REPAIR_RULES_BY_COLUMN),
        "repairs": F.filter(
            F.array(*entries), lambda entry: entry["new_value"].isNotNull()
        ),
        **{name: F.coalesce(f"new_{name}", name) for name in _REPAIR_RULES_BY_COLUMN},
    }
    return (
        normalize_bronze(bronze)
        .withColumns(repaired_cols)
        .withColumns(output_cols)
        .drop(*repaired_cols)
    )


def replay_repairs(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Backfill repaired lines into the star schema built from this bronze table, and return them.

    The fact has no unique key, so all rows sharing a repaired line's ID are rebuilt from bronze.
    Only the old and new month partitions of those lines are overwritten, and missing dimension
    rows are appended. Every repair is logged, including those on non-sale lines. The replay is
    idempotent and safe to rerun after an interruption.
    """
    repaired = typed_lines(
        materialize(with_repairs(normalize_bronze(bronze).filter(_needs_repair())))
    )
    lines = repaired.filter(is_sale())
    fact = warehouse.table("silver", "fact_orders")
    log_entries = repaired.select(
        "row_id", "_source_file", "_ingest_timestamp", F.inline("repairs")
    )

    def overwrite_affected_partitions() -> None:
        order_dates = F.array("order_date", parse_date(F.col("as_loaded.order_date")))
        months = months_of(lines.select(F.explode(order_dates).alias("order_date")))
        repaired_ids = materialize(lines.select("row_id").distinct())
        reprocessed = materialize(
            with_repairs(lookup_group(bronze, repaired_ids, ["row_id"], "left_semi"))
        )
        unchanged = lookup_group(
            fact.read(months), repaired_ids, ["row_id"], "left_anti"
        )
        rows = order_fact(valid_sales_lines(reprocessed)).unionByName(unchanged)
        fact.replace_parts(rows, month_label("order_date"), months)

    def append_missing_dimension_rows(name: str) -> None:
        table = warehouse.table("silver", name)
        table.append(SILVER_TABLES[name](lines).subtract(table.read()))

    run_concurrently(
        warehouse.spark,
        overwrite_affected_partitions,
        lambda: warehouse.save("silver", REPAIR_LOG, log_entries),
        *(partial(append_missing_dimension_rows, name) for name in DIMENSIONS),
    )
    was_valid = (parse_number(F.col("as_loaded.quantity")) > 0).eqNullSafe(True)
    return lines.select(
        *FACT_ORDERS,
        F.array_join("repairs.column_name", "|").alias("repaired_columns"),
        (~was_valid).alias("readmitted"),
    )


def silver_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, replay the repairs into it, and return the repaired lines."""
    bronze = read_table(spark, data_dir, "raw_order_lines")
    warehouse = Warehouse.temporary(spark)
    write_silver(warehouse, valid_sales_lines(bronze), *SILVER_TABLES)
    return replay_repairs(warehouse, bronze)
