"""Safe parsing of raw strings: invalid values become null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
_NUMBER_PATTERN = (
    r"\A *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|Infinity) *\z"
)


def parse_date(text: Column) -> Column:
    """Parse a valid M/d/yyyy date with no surrounding characters.

    Converting to ISO format first keeps the result independent of the session's time parser policy.
    """
    iso_date = F.regexp_replace(text, _DATE_PATTERN, "$3-$1-$2")
    return F.when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or Infinity, ignoring surrounding spaces.

    A plain cast would also accept Java literals and parse a pack size like ``2f`` as a number.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < math.inf
