"""Order date parsing and time arithmetic, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    explode,
    instr,
    lit,
    regexp_replace,
    replace,
    sequence,
    substring,
    to_date,
    trunc,
    when,
)

from orderloom.functions.reuse import reusable

# A (year, month) pair.
Month = tuple[int, int]

# Supported order date formats: 03-09-24, 2024-03-09 and 09/03/2024 all parse to the same date.
_DAY = "([0-9]{1,2}| [0-9])"
_MONTH = "([0-9]{1,2})"
_YEAR = "(?!0000)([0-9]{4})"
_MDY = rf"\A{_MONTH}-{_DAY}-([0-9][0-9])\z"
_YMD = rf"\A{_YEAR}-{_MONTH}-{_DAY}\z"
_DMY = rf"\A{_DAY}/{_MONTH}/{_YEAR}\z"
# Two-digit years at or above the pivot map to 19xx.
_CENTURY_PIVOT = "69"


@reusable
def parse_day(text: Column) -> Column:
    """Parse stripped text as a date in one of the three supported formats, or return null."""
    century = when(substring(text, -2, 2) >= _CENTURY_PIVOT, "19").otherwise("20")
    iso_date = (
        when(text.rlike(_YMD), text)
        .when(text.rlike(_MDY), concat(century, regexp_replace(text, _MDY, "$3-$1-$2")))
        .when(text.rlike(_DMY), regexp_replace(text, _DMY, "$3-$2-$1"))
    )
    return replace(iso_date, lit(" ")).try_cast("date")


def detect_date_layout(text: Column, parsed_date: Column) -> Column:
    """Return the format `parse_day` used to get `parsed_date` from `text`: mdy, ymd, dmy or none."""
    return (
        when(parsed_date.isNull(), "none")
        .when(text.contains("/"), "dmy")
        .when(instr(text, "-") == 5, "ymd")
        .otherwise("mdy")
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; plain `lit` would shift the value by the local time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(column: Column | str) -> Column:
    """Truncate a date or TIMESTAMP_NTZ column to the first day of the month."""
    return trunc(to_date(column), "month")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two TIMESTAMP_NTZ columns."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from `start_date` to `end_date`, inclusive."""
    if start_date > end_date:
        raise ValueError(f"{start_date} to {end_date} is not a period")
    return explode(sequence(lit(start_date), lit(end_date)))
