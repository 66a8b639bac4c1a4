"""Backfill monthly partitions of the staging table to pick up late-arriving records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.dates import Month, timestamp_ntz_literal
from orderloom.plans.records import get_latest_valid_records
from orderloom.schemas import LONG, PERIOD, STAGING, struct_of
from orderloom.sources import tables
from orderloom.sources.partitioned import (
    in_months,
    read_by_month,
    overwrite_month_partitions,
    write_by_month,
)
from orderloom.sources.scratch import new_scratch_path

PARTITIONED_STAGING = struct_of(STAGING, record_id=LONG)


def month_range(first: Month, last: Month) -> list[Month]:
    """Return the (year, month) pairs from `first` to `last`, inclusive."""
    if first > last or not all(1 <= month <= 12 for _, month in (first, last)):
        raise ValueError(f"{first} to {last} is not a range of months")
    start, end = (year * 12 + month - 1 for year, month in (first, last))
    return [(index // 12, index % 12 + 1) for index in range(start, end + 1)]


def backfill_months(
    records_df: DataFrame, path: str, first: Month, last: Month
) -> None:
    """Rebuild the monthly partitions `first` to `last` at `path` from the full record log.

    Other partitions are unchanged, so an order whose date has moved across the range boundary
    may be duplicated or missing until its other partition is also rebuilt.
    """
    overwrite_month_partitions(
        get_latest_valid_records(records_df), path, month_range(first, last)
    )


def staging_month_backfill(
    spark: SparkSession,
    data_dir: str,
    loaded_before: datetime = datetime(2024, 4, 1),
    first: Month = (2024, 1),
    last: Month = (2024, 3),
) -> DataFrame:
    """Build the staging table as of `loaded_before`, backfill the given months and read it back."""
    records_df = tables.order_records(spark, data_dir)
    path = new_scratch_path(spark, "orders_staging")
    before_cutoff_df = records_df.filter(
        col("ingestion_ts") < timestamp_ntz_literal(loaded_before)
    )
    write_by_month(get_latest_valid_records(before_cutoff_df), path)
    backfill_months(records_df, path, first, last)
    return read_by_month(spark, path, PARTITIONED_STAGING).select(
        "order_id",
        "status",
        "category",
        "qty",
        "revenue",
        *PERIOD,
        "record_id",
        in_months(month_range(first, last)).alias("backfilled"),
    )
