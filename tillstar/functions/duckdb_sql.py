"""DuckDB reference implementations of the column expressions.

Each package has a ``duckdb_sql`` module that defines its expected results in simple, unoptimized
SQL. Jobs do not use these modules; the tests compare Spark results against them.
"""


def rounded(value: str, digits: int = 2) -> str:
    """Build SQL to round a double's shortest decimal form half away from zero, matching Spark."""
    rounded_sql = (
        f"round(({value})::VARCHAR::DECIMAL(38, 20), {digits})::VARCHAR::DOUBLE"
    )
    return f"CASE WHEN abs({value}) < 1e15 THEN {rounded_sql} ELSE {value} END"


def total(amount: str, clause: str = "") -> str:
    """Build SQL for a sum rounded to cents, or 0 if there are no values.

    ``clause`` is an optional ``FILTER`` or ``OVER`` clause.
    """
    return rounded(f"coalesce(sum({amount}) {clause}, 0)")


def day(text: str) -> str:
    """Build SQL to parse an M/d/yyyy string as a date."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}')
        AND {text} NOT LIKE '%/0000' THEN try_strptime({text}, '%m/%d/%Y')::DATE END"""


def parse_number(text: str) -> str:
    """Build SQL to parse a numeric string as a double."""
    pattern = r" *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


def first_of_month(date: str) -> str:
    """Build SQL to truncate a date to the first day of its month."""
    return f"date_trunc('month', {date})::DATE"
