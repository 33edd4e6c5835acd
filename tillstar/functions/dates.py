"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.keys import date_key

_SECONDS_PER_DAY = 86_400
_SATURDAY = 5


def delivery_days() -> Column:
    """Return the days from order to shipment, negative if the ship date is earlier."""
    return F.datediff("ship_date", "order_date").alias("delivery_days")


def order_year() -> Column:
    """Return the calendar year of the order date."""
    return F.year("order_date").alias("order_year")


def order_month() -> Column:
    """Truncate the order date to the first day of its month."""
    return F.trunc("order_date", "month").alias("order_month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as a yyyy-MM folder name, or ``undated`` for null."""
    return F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit("undated"))


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0, for month arithmetic."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes, using ISO weeks but calendar years."""
    return {
        "date_key": date_key(date_col),
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month_number": F.month(date_col),
        "month_name": F.date_format(date_col, "MMMM"),
        "week_of_year": F.weekofyear(date_col),
        "day_of_month": F.day(date_col),
        "day_name": F.date_format(date_col, "EEEE"),
        "is_weekend": F.weekday(date_col) >= _SATURDAY,
    }
