"""Expressions for finding record boundaries, field counts and header names in CSV text.

Spark's CSV source applies one header to a whole folder and does not expose a record's field count.
These expressions extract both per file; the values themselves are parsed by ``from_csv``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schemas import STANDARD_HEADER, to_ddl

# Possessive quantifiers keep matching time linear and stack depth constant for any field length.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)"
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
# Set slightly below the field count at which Spark's CSV parser fails.
_MAX_PARSER_FIELDS = 20_000


def header_record(content: Column | str) -> Column:
    """Return the text of a file's first record, or null if it has none."""
    first_record = F.regexp_extract(
        content, rf"\A{_BYTE_ORDER_MARK}(?:\r?\n)*+{_RECORD}", 1
    )
    return F.nullif(first_record, F.lit(""))


def data_records(content: Column | str) -> Column:
    """Return the raw records after the header, skipping blank lines."""
    records = F.regexp_extract_all(
        content, F.lit(rf"{_BYTE_ORDER_MARK}{_RECORD}(?:\r?\n|\z)")
    )
    return F.filter(F.array_remove(records, ""), lambda _, index: index > 0)


def ends_in_quotes(line: Column, begins_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field. Only a field's leading quote opens one."""
    return (F.concat(F.lit('"'), line) if begins_in_quotes else line).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )


def can_close_quotes(line: Column) -> Column:
    """Check whether a line contains a quote that is not escaped by doubling."""
    return F.replace(line, F.lit('""')).contains('"')


def field_count(record: Column | str) -> Column:
    """Count the fields in a record, including empty ones."""
    return F.array_size(_split_raw_fields(record))


def clean_name(name: Column) -> Column:
    """Trim whitespace from a header name and replace each inner space with an underscore."""
    return F.translate(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""), " ", "_")


def header_names(record: Column | str) -> Column:
    """Return the cleaned column names in a header record, or an empty array for null."""
    names = F.transform(
        _split_raw_fields(record), lambda field: clean_name(_unquote(field))
    )
    return F.coalesce(names, F.array())


def standard_names() -> Column:
    """Return the cleaned column names of the standard header as an array."""
    return F.split(F.lit(",".join(STANDARD_HEADER)), ",")


def parse_record(record: Column | str, names: Iterable[str]) -> Column:
    """Parse a record into a struct of untrimmed strings.

    Empty or missing fields become null, and extra fields are dropped.
    """
    record, names = F.col(record) if isinstance(record, str) else record, list(names)
    schema = to_ddl(dict.fromkeys(names, "string"))

    def to_struct(values: Column) -> Column:
        return F.struct(
            *(F.get(values, index).alias(name) for index, name in enumerate(names))
        )

    # Spark's parser limits the field count and treats NUL as an escape character, so fall back
    # to regex splitting for the rare records that could be affected.
    needs_fallback = (F.octet_length(record) > _MAX_PARSER_FIELDS) | record.contains(
        "\0"
    )
    values = F.transform(
        _split_raw_fields(record), lambda f: F.when(~f.isin("", '""'), _unquote(f))
    )
    parsed = F.from_csv(record, schema, {"escape": '"', "mode": "PERMISSIVE"})
    return F.when(needs_fallback, F.transform(F.array(values), to_struct)[0]).otherwise(
        parsed
    )


def _split_raw_fields(record: Column | str) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
