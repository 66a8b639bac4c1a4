"""Parse CSV lines into typed order rows and report reject reasons for malformed lines."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, substring, when

from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.functions.delimited import split_raw, unquote
from orderloom.functions.numbers import parse_float, parse_integer
from orderloom.functions.text import tidy
from orderloom.operators.barrier import with_columns_no_pushdown
from orderloom.schemas import MEASURES, OPTIONAL_DEFAULTS, ORDER_FIELDS, TEXT_FIELDS

REPORTED_PREFIX_LENGTH = 80


def split_csv_fields(
    lines: DataFrame, names: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Split the CSV `line` into string columns and add the field count as `n_fields`."""
    return map_fields_to_columns(lines, split_raw("line"), names)


def map_fields_to_columns(
    lines: DataFrame, raw_fields: Column, names: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Map split fields to `names` by position. Missing fields are null; extras are ignored."""
    columns = {name: get("_fields", index) for index, name in enumerate(names)}
    return (
        lines.withColumn("_fields", raw_fields)
        .withColumns({**columns, "n_fields": size("_fields")})
        .withColumns({name: unquote(name) for name in names})
        .drop("_fields")
    )


def default_optional_fields(
    rows: DataFrame, defaults: Mapping[str, str] = OPTIONAL_DEFAULTS
) -> DataFrame:
    """Fill missing trailing fields with defaults. Empty strings are left unchanged."""
    return rows.fillna(dict(defaults))


def strip_text(rows: DataFrame, columns: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Strip surrounding whitespace from string columns; null becomes the empty string."""
    return rows.withColumns({name: tidy(name) for name in columns})


def cast_measures(rows: DataFrame) -> DataFrame:
    """Cast `qty` to bigint and `amount` to double; unparseable values become null."""
    parsed_measures = {"qty": parse_integer("qty"), "amount": parse_float("amount")}
    return with_columns_no_pushdown(strip_text(rows, MEASURES), parsed_measures)


def cast_order_fields(rows: DataFrame) -> DataFrame:
    """Convert the nine raw fields to an order row: cast measures, fill defaults and strip text."""
    return (
        rows.transform(cast_measures)
        .transform(default_optional_fields)
        .transform(strip_text)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the nine typed order fields to every line, including malformed ones."""
    return cast_order_fields(split_csv_fields(lines))


def stamp_ingestion(rows: DataFrame, moment: datetime | None = None) -> DataFrame:
    """Add `ingestion_ts`: `moment` (default: now) as a UTC literal, stable across evaluations."""
    moment = moment or datetime.now(timezone.utc)
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return rows.withColumn("ingestion_ts", timestamp_ntz_literal(moment))


def is_well_formed() -> Column:
    """Check that a `parse_lines` row has both measures, and therefore all required fields."""
    return col("qty").isNotNull() & col("amount").isNotNull()


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Drop `parse_lines` rows that have too few fields or an unparseable number."""
    return parsed.filter(is_well_formed())


def reject_reason() -> Column:
    """Return the first parse error of a `parse_lines` row in field order, or null if none."""
    return (
        when(col("n_fields") <= ORDER_FIELDS.index("qty"), "too_few_fields")
        .when(col("qty").isNull(), "bad_qty")
        .when(col("n_fields") <= ORDER_FIELDS.index("amount"), "too_few_fields")
        .when(col("amount").isNull(), "bad_amount")
    )


def line_prefix() -> Column:
    """Return `line` truncated for display in reports."""
    return substring("line", 1, REPORTED_PREFIX_LENGTH).alias("line_prefix")


def get_malformed_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows that `drop_malformed` drops, adding `reason` and `line_prefix`."""
    malformed = parsed.filter(~is_well_formed())
    return malformed.select("*", reject_reason().alias("reason"), line_prefix())
