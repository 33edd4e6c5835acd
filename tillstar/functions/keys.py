"""Surrogate keys derived from each row's own values, so no lookup join is needed."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customers are identified by name and address; the account ID is not part of the key.
CUSTOMER_NATURAL_KEY = ("customer_name", "city", "postal_code")


def customer_key() -> Column:
    """Return the hex SHA-256 of name, city and postal code, skipping nulls and their delimiters."""
    return F.sha2(F.concat_ws("|", *CUSTOMER_NATURAL_KEY), 256).alias("customer_key")


def product_key() -> Column:
    """Return the hex SHA-256 of the product ID, or null if the ID is null."""
    return F.sha2("product_id_raw", 256).alias("product_key")


def date_key(date_col: Column | str) -> Column:
    """Encode a date as a yyyyMMdd integer."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col)


def short_hash(col_name: str) -> Column:
    """Return a 64-bit hash of a column, preserving nulls."""
    return F.when(F.isnotnull(col_name), F.xxhash64(col_name))


def fingerprint(string_cols: Iterable[str]) -> Column:
    """Return a 32-byte row hash.

    JSON encoding preserves field boundaries and distinguishes nulls from empty strings.
    """
    return F.unhex(F.sha2(F.to_json(F.array(*string_cols)), 256))
