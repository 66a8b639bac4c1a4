"""Restatements of monthly totals caused by late or corrected records after month-end close."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, lead, lit, make_date, when, xxhash64

from orderloom.functions.dates import month_start
from orderloom.functions.money import sum_money
from orderloom.functions.numbers import is_finite
from orderloom.operators.clean import filter_positive
from orderloom.operators.dedup import dedup_latest
from orderloom.operators.parse import strip_text
from orderloom.plans.records import RECORD_SORT_KEYS, enriched_records
from orderloom.schemas import SUMMARY_KEY
from orderloom.sources import tables


def compute_restatements(records: DataFrame) -> DataFrame:
    """Compare each month's totals as of month-end close with its final totals, per category.

    All months are computed in one pass. Only an order's latest record in an ingestion month can be
    current at a close, and it stays current until the ingestion month of the next such record. This
    limits even hot keys to one row per month.
    """
    valid_records = strip_text(filter_positive(records), ["order_id"])
    month_end_records = dedup_latest(
        valid_records.withColumn("known_from", month_start("ingestion_ts")),
        ["order_id", "known_from"],
        RECORD_SORT_KEYS,
    )
    order_window = Window.partitionBy(xxhash64("order_id"), "order_id").orderBy(
        "known_from"
    )
    versions = month_end_records.withColumn(
        "replaced_in", lead("known_from").over(order_window)
    )

    revenue = col("revenue")
    replaced_in = col("replaced_in")
    order_month = make_date("order_year", "order_month", lit(1))
    is_current_at_close = (col("known_from") <= order_month) & (
        replaced_in.isNull() | (replaced_in > order_month)
    )
    is_final = replaced_in.isNull() & order_month.isNotNull()
    revenue_delta = when(is_final & ~is_current_at_close, revenue).when(
        is_current_at_close & ~is_final, -revenue
    )
    return (
        enriched_records(versions)
        .filter(is_finite(revenue))
        .groupBy(*SUMMARY_KEY)
        .agg(
            count_if(is_current_at_close).alias("closed_orders"),
            count_if(is_final).alias("final_orders"),
            sum_money(when(is_current_at_close, revenue)).alias("closed_revenue"),
            sum_money(when(is_final, revenue)).alias("final_revenue"),
            sum_money(revenue_delta).alias("revenue_change"),
        )
        .filter(col("closed_orders") + col("final_orders") > 0)
    )


def summary_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the restatements for every month in the log."""
    return compute_restatements(tables.order_records(spark, data_dir))
