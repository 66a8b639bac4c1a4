"""Diff two staging tables, such as the outputs of two runs or two versions of the load."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, struct, when

from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.plans.records import get_latest_valid_records
from orderloom.schemas import STAGING
from orderloom.sources import tables

# Every run sets a new `ingestion_ts`, so it is excluded from the comparison.
COMPARED_COLUMNS = tuple(
    name for name in STAGING.names if name not in ("order_id", "ingestion_ts")
)


def diff_staging(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per `added`, `removed` or `changed` order, omitting unchanged orders.

    For changed orders, `changed_columns` is a comma-separated list of the columns that differ.
    """

    def pack_columns(orders: DataFrame, name: str) -> DataFrame:
        return orders.select("order_id", struct(*COMPARED_COLUMNS).alias(name))

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in COMPARED_COLUMNS
    )
    return (
        pack_columns(before, "old")
        .join(pack_columns(after, "new"), "order_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "order_id",
            change_type.alias("change"),
            when(change_type == "changed", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            old["revenue"].alias("revenue_before"),
            new["revenue"].alias("revenue_after"),
        )
    )


def staging_changes(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Return the staging table changes caused by records ingested at or after `since`."""
    records = tables.order_records(spark, data_dir)
    prior_records = records.filter(col("ingestion_ts") < timestamp_ntz_literal(since))
    return diff_staging(
        get_latest_valid_records(prior_records), get_latest_valid_records(records)
    )
