"""Strict parsing of numeric fields in an order line.

Spark's casts accept formats that are invalid in a feed (`1.5d`, `0x1p3`) and reject digit
separators (`1_000`), so values are validated with a regex and the cast only does the conversion.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, when

from orderloom.functions.reuse import reusable

_DIGITS = "[0-9]++(?:_[0-9]++)*+"
_MANTISSA = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})"
_INTEGER = rf"\A[+-]?{_DIGITS}\z"
_FLOAT = rf"\A(?i)[+-]?(?:{_MANTISSA}(?:e[+-]?{_DIGITS})?|inf|infinity|nan)\z"


@reusable
def parse_integer(text: Column) -> Column:
    """Parse stripped text as a 64-bit integer, or return null. `2.0` is not a valid integer."""
    return when(text.rlike(_INTEGER), replace(text, lit("_")).try_cast("long"))


@reusable
def parse_float(text: Column) -> Column:
    """Parse stripped text as a double, including infinity and NaN, or return null."""
    number = replace(text, lit("_")).try_cast("double")
    # Signed NaN is the only valid input that the cast does not support.
    return when(text.rlike(_FLOAT), coalesce(number, lit(math.nan)))


def is_finite(number: Column | str) -> Column:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf
