"""Date, month and duration expressions that are independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_format,
    floor,
    lit,
    make_date,
    month,
    pmod,
    regexp_extract,
    when,
    year,
)
from pyspark.sql.types import StringType

from lossbook.functions import ColumnOrName, as_column

# Matches a year, a year and month, or a full date optionally followed by a space or T and any text.
_ISO_DATE_PATTERN = (
    r"(?s)\A\s*(\d{4}(?:-\d{1,2}){0,2}(?=\s*\z)|\d{4}-\d{1,2}-\d{1,2}(?=[ T]))"
)


def parse_iso_date(col: ColumnOrName) -> Column:
    """Parse an ISO date string. Return null for other formats, non-date text and invalid dates."""
    return regexp_extract(col, _ISO_DATE_PATTERN, 1).try_cast("date")


def column_as_date(df: DataFrame, name: str) -> Column:
    """Convert a date, timestamp or string column to a date."""
    return (
        parse_iso_date(name)
        if _is_string_column(df, name)
        else F.col(name).cast("date")
    )


def column_as_timestamp_ntz(df: DataFrame, name: str) -> Column:
    """Convert a date, timestamp or string column to a timestamp without time zone."""
    if not _is_string_column(df, name):
        return F.col(name).cast("timestamp_ntz")
    midnight = parse_iso_date(name).cast("timestamp_ntz")
    return when(
        midnight.isNotNull(), coalesce(F.col(name).try_cast("timestamp_ntz"), midnight)
    )


def month_number(col: ColumnOrName) -> Column:
    """Return the months since year 0, a cheap grouping key that increases by one per month."""
    return year(col) * 12 + month(col) - 1


def month_label(index: ColumnOrName) -> Column:
    """Format a :func:`month_number` index as ``yyyy-MM``."""
    index = as_column(index)
    month_start = make_date(floor(index / 12).cast("int"), pmod(index, 12) + 1, lit(1))
    return date_format(month_start, "yyyy-MM")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours between two local timestamps."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / 3600


def _is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)
