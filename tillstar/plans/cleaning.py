"""Cleaning rules that convert bronze rows to typed, keyed order lines, in batch or streaming."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.keys import customer_key, date_key, product_key
from tillstar.functions.parsing import is_finite, parse_date, parse_number
from tillstar.schemas import (
    CLEAN_LINE_COLUMNS,
    RAW_COLUMNS,
    RAW_DATE_COLUMNS,
    RAW_NUMERIC_COLUMNS,
    SILVER_NAMES,
    normalize_column_name,
)
from tillstar.sources.inputs import read_table

# Default values for null address fields.
ADDRESS_DEFAULTS = {"city": "Unknown City", "postal_code": "00000"}


class MissingColumnsError(ValueError):
    """Raised when a bronze table is missing any of the 21 business columns."""


def is_sale() -> Column:
    """Whether a typed line has a positive quantity.

    False for returns, cancellations and missing or unparseable quantities; never null.
    """
    return (F.col("order_quantity") > 0).eqNullSafe(True)


def is_unparseable(raw_column: str) -> Column:
    """Whether a typed line's non-null raw value failed to parse as a date or number."""
    return F.isnotnull(f"raw.{raw_column}") & F.isnull(
        SILVER_NAMES.get(raw_column, raw_column)
    )


def has_full_address() -> Column:
    """Whether a typed line's raw city and postal code are both non-null."""
    return F.isnotnull("raw.city") & F.isnotnull("raw.postal_code")


def has_full_identity() -> Column:
    """Whether a typed line's customer key was derived without null or defaulted fields."""
    return F.isnotnull("customer_name") & has_full_address()


@dataclass(frozen=True)
class CleaningRules:
    """Options for stricter cleaning. By default, unparseable values become null without an error."""

    fail_on_bad_dates: bool = False
    drop_non_finite: bool = False

    def keeps(self) -> Column:
        """Return the filter condition for valid typed lines."""
        condition = is_sale()
        if self.drop_non_finite:
            for name in (
                SILVER_NAMES[raw_column] for raw_column in RAW_NUMERIC_COLUMNS
            ):
                condition &= F.isnull(name) | is_finite(name)
        return condition

    def date(self, name: str) -> Column:
        """Parse a raw date column, failing on invalid values if ``fail_on_bad_dates`` is set."""
        raw_value = F.col(name)
        if not self.fail_on_bad_dates:
            return parse_date(raw_value)
        parse_error = F.raise_error(F.concat(F.lit(f"unreadable {name}: "), raw_value))
        return F.when(
            raw_value.isNotNull(), F.coalesce(parse_date(raw_value), parse_error)
        )


DEFAULT_CLEANING_RULES = CleaningRules()


def normalize_bronze(bronze: DataFrame) -> DataFrame:
    """Normalize column names (``Row_ID`` to ``row_id``) and cast the business columns to string."""
    dtypes = {normalize_column_name(name): dtype for name, dtype in bronze.dtypes}
    missing = [name for name in RAW_COLUMNS if name not in dtypes]
    if missing:
        raise MissingColumnsError(
            f"the bronze table lacks the columns {', '.join(missing)}"
        )
    df = bronze if list(dtypes) == bronze.columns else bronze.toDF(*dtypes)
    casts = {
        name: F.col(name).cast("string")
        for name in RAW_COLUMNS
        if dtypes[name] != "string"
    }
    return df.withColumns(casts) if casts else df


def typed_lines(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Parse values, fill defaults, rename columns and add keys, without filtering any rows.

    Extra columns pass through, and the ``raw`` struct preserves the original strings. Spark
    prunes any columns that are not used downstream.
    """
    column_exprs = {
        "raw": F.struct(*RAW_COLUMNS),
        **{name: rules.date(name) for name in RAW_DATE_COLUMNS},
        **{name: parse_number(F.col(name)) for name in RAW_NUMERIC_COLUMNS},
        **{
            name: F.coalesce(name, F.lit(default))
            for name, default in ADDRESS_DEFAULTS.items()
        },
    }
    date_keys = (date_key(name).alias(f"{name}_key") for name in RAW_DATE_COLUMNS)
    return (
        normalize_bronze(bronze)
        .withColumns(column_exprs)
        .withColumnsRenamed(SILVER_NAMES)
        .select("*", customer_key(), product_key(), *date_keys)
    )


def valid_sales_lines(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Return the typed lines that are valid sales, without deduplicating them."""
    return typed_lines(bronze, rules).filter(rules.keeps())


def silver_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned order lines from which all silver tables are derived."""
    return valid_sales_lines(read_table(spark, data_dir, "raw_order_lines")).select(
        *CLEAN_LINE_COLUMNS
    )
