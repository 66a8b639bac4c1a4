"""SCD Type 2 history table with every version of each order and its validity interval."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.operators.clean import filter_positive
from orderloom.operators.sequences import collapse_runs
from orderloom.plans.records import RECORD_SORT_KEYS, enriched_records
from orderloom.sources import tables
from orderloom.sources.scratch import new_scratch_path

TRACKED_COLUMNS = ("status", "category", "qty", "amount")


def build_order_versions(records_df: DataFrame) -> DataFrame:
    """Collapse consecutive valid records with equal tracked columns into one row per order version."""
    valid_df = enriched_records(filter_positive(records_df))
    return collapse_runs(
        valid_df, "order_id", RECORD_SORT_KEYS, TRACKED_COLUMNS
    ).select(
        "order_id",
        col("run_no").alias("version"),
        *TRACKED_COLUMNS,
        col("ingestion_ts").alias("valid_from"),
        col("next_run.ingestion_ts").alias("valid_to"),
        col("next_run").isNull().alias("is_current"),
    )


def write_history(records_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the history table at `path` and return it."""
    return tables.write_parquet(build_order_versions(records_df), path)


def as_of(history_df: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the version of each order that was valid at `timestamp`."""
    as_of_ts = timestamp_ntz_literal(timestamp)
    still_valid = col("is_current") | (col("valid_to") > as_of_ts)
    return history_df.filter((col("valid_from") <= as_of_ts) & still_valid)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table for the full record log and read it back."""
    records_df = tables.order_records(spark, data_dir)
    return write_history(records_df, new_scratch_path(spark, "order_history"))
