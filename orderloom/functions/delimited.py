"""Split a physical line of delimited text into fields.

A field that starts with a double quote is quoted up to the closing quote or the end of the line,
and quotes inside it are escaped by doubling. Quotes anywhere else are literal text. `from_csv` is
unsuitable: it cannot distinguish empty from missing fields and handles stray quotes differently.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    element_at,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

from orderloom.functions.reuse import reusable

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_INSIDE_QUOTES = '[^"]*+(?:""[^"]*+)*+'
# Matches the opening quote, an escaped quote, or the closing quote and any trailing text.
_QUOTING = r'(?s)\A"|"("|.*)'


@reusable
def split_raw(line: Column, separator: str = ",") -> Column:
    """Split a line on separators outside quotes, preserving each field's raw text."""
    escaped_sep = re.escape(separator)
    field_pattern = f'{escaped_sep}((?:"{_INSIDE_QUOTES}"?)?+[^{escaped_sep}]*+)'
    quote_aware_split = regexp_extract_all(
        concat(lit(separator), line), lit(field_pattern)
    )
    return when(line.contains('"'), quote_aware_split).otherwise(
        split(line, escaped_sep)
    )


@reusable
def unquote(raw_field: Column) -> Column:
    """Remove enclosing quotes and unescape doubled quotes in a field from `split_raw`."""
    unquoted = regexp_replace(raw_field, _QUOTING, "$1")
    return when(raw_field.startswith('"'), unquoted).otherwise(raw_field)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the last field of a comma-separated line is missing its closing quote."""
    last_field = element_at(split_raw(line), -1)
    return line.contains('"') & last_field.rlike(rf'\A"{_INSIDE_QUOTES}\z')


def closes_quotes(line: Column) -> Column:
    """Check whether a line appears to continue and close a quoted field from a previous line."""
    return line.contains('"') & line.rlike(rf'\A{_INSIDE_QUOTES}"(?:,|\z)')
