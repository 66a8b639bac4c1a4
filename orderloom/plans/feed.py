"""Pipelines that transform order CSV lines into one staging row per order."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from orderloom.functions.orders import is_valid
from orderloom.operators.clean import filter_positive
from orderloom.operators.dedup import dedup_latest, prepend_key_hash
from orderloom.operators.enrich import enrich
from orderloom.operators.parse import (
    drop_malformed,
    is_well_formed,
    line_prefix,
    parse_lines,
    get_malformed_rows,
    reject_reason,
    stamp_ingestion,
)
from orderloom.schemas import ORDER_FIELDS, STAGING
from orderloom.sources import tables
from orderloom.sources.csv_files import FILE_ORDER_COLUMN, extract_file_numbers
from orderloom.sources.scratch import materialize


class LoadResult(NamedTuple):
    """The output of a load: the rows of `parse_latest_valid_lines` and `rejected_lines`."""

    winners: DataFrame
    rejects: DataFrame


def position_columns(lines: DataFrame) -> list[str]:
    """Return the source position columns. Only lines read from files have a `file_path`."""
    return [
        name for name in ("file_id", "file_path", "line_no") if name in lines.columns
    ]


def line_sort_keys(lines: DataFrame) -> list[Column | str]:
    """Return the sort keys that order lines from earliest to latest."""
    if "file_path" not in lines.columns:
        return ["file_id", "line_no"]
    file_order = (
        FILE_ORDER_COLUMN
        if FILE_ORDER_COLUMN in lines.columns
        else extract_file_numbers("file_path")
    )
    return [file_order, "file_path", "line_no"]


def drop_headers(feed: DataFrame) -> DataFrame:
    """Drop each file's header, the line with its lowest `line_no`.

    Files normally start at the same line number, in which case a scan filter avoids the anti join.
    """
    headers = feed.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    min_header_line, max_header_line = headers.agg(
        F.min("line_no"), F.max("line_no")
    ).first()
    if min_header_line == max_header_line:
        return feed.filter(col("line_no") > lit(min_header_line))
    return feed.join(headers, ["file_id", "line_no"], "anti")


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the position, `reason`, `line_prefix` and raw line of malformed `parse_lines` rows."""
    return get_malformed_rows(parsed).select(
        *position_columns(parsed), "reason", "line_prefix", "line"
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and return the malformed rows. See `get_rejected_rows`."""
    return get_rejected_rows(parse_lines(lines))


def materialize_parsed_lines(lines: DataFrame) -> DataFrame:
    """Parse and materialize lines for reuse, keeping the raw text only for malformed lines."""
    malformed_line = when(~is_well_formed(), col("line")).alias("line")
    columns = [*position_columns(lines), *ORDER_FIELDS, "n_fields", malformed_line]
    return materialize(parse_lines(lines).select(*columns))


def line_counts() -> list[Column]:
    """Return the `data_lines`, `rejected` (malformed) and `filtered` counts for parsed lines."""
    return [
        count("*").alias("data_lines"),
        count_if(~is_well_formed()).alias("rejected"),
        count_if(is_well_formed() & ~is_valid()).alias("filtered"),
    ]


def get_latest_valid_rows(
    parsed: DataFrame, ingestion_ts: datetime | None = None
) -> DataFrame:
    """Return each order's latest valid `parse_lines` row: staging columns, then source position.

    Filtering runs before deduplication, so a later invalid line never replaces a valid one. It also
    drops empty cancellations, whose quantity is zero. Only the deduplicated rows are enriched.
    """
    position_cols = position_columns(parsed)
    return (
        parsed.transform(drop_malformed)
        .transform(filter_positive)
        .transform(dedup_latest, prepend_key_hash("order_id"), line_sort_keys(parsed))
        .transform(stamp_ingestion, ingestion_ts)
        .transform(enrich)
        .select(*STAGING.names, *position_cols)
    )


def parse_latest_valid_lines(
    lines: DataFrame, ingestion_ts: datetime | None = None
) -> DataFrame:
    """Parse lines and return the latest valid row per order. See `get_latest_valid_rows`."""
    return get_latest_valid_rows(parse_lines(lines), ingestion_ts)


def split_latest_and_rejected(
    lines: DataFrame, ingestion_ts: datetime | None = None
) -> LoadResult:
    """Materialize the latest valid and the malformed rows together, parsing each line only once.

    Malformed lines survive deduplication because each has a unique `fault` struct in its key.
    """
    position_cols = position_columns(lines)
    is_malformed = ~is_well_formed()
    parse_error = when(
        is_malformed, struct(*position_cols, reject_reason().alias("reason"), "line")
    )
    deduplicated = materialize(
        parse_lines(lines)
        .filter(is_valid() | is_malformed)
        .withColumn("fault", parse_error)
        .transform(
            dedup_latest, prepend_key_hash("order_id", "fault"), line_sort_keys(lines)
        )
        .select(*ORDER_FIELDS, *position_cols, "fault")
        .transform(enrich)
    )
    orders = stamp_ingestion(deduplicated.filter(isnull("fault")), ingestion_ts)
    rejected = deduplicated.filter(isnotnull("fault")).select("fault.*")
    return LoadResult(
        winners=orders.select(*STAGING.names, *position_cols),
        rejects=rejected.select(*position_cols, "reason", line_prefix(), "line"),
    )


def orders_staging(lines: DataFrame, ingestion_ts: datetime | None = None) -> DataFrame:
    """Parse, clean, deduplicate and enrich lines into staging rows stamped with `ingestion_ts`."""
    return parse_latest_valid_lines(lines, ingestion_ts).select(*STAGING.names)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of `order_feed`, excluding file headers."""
    return drop_headers(tables.order_feed(spark, data_dir))


def parse_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every well-formed feed line into a typed order row, without cleaning."""
    parsed = drop_malformed(parse_lines(read_feed_lines(spark, data_dir)))
    return stamp_ingestion(parsed.select("file_id", "line_no", *ORDER_FIELDS))


def staged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table from the full feed without writing it."""
    return orders_staging(read_feed_lines(spark, data_dir))
