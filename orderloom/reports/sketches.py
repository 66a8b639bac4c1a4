"""Approximate aggregations using fixed-size sketches, where exact results need a full shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
    when,
    xxhash64,
)

from orderloom.functions.dates import month_start
from orderloom.plans.records import read_order_events, read_priced_orders
from orderloom.sources import tables
from orderloom.sources.scratch import new_scratch_path

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Pre-aggregate frequency sketches into this many groups so no single task receives all of them.
_MERGE_GROUPS = 100


def daily_order_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the order ids seen on each ingestion `day`."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("order_id"), _HLL_LG_CONFIG_K)
    return events.groupBy(to_date("ingestion_ts").alias("day")).agg(
        sketch.alias("sketch")
    )


def estimate_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct order counts per day, per month and overall using only daily sketches."""
    level = (
        when(grouping("month") == 1, "total")
        .when(grouping("day") == 1, "month")
        .otherwise("day")
    )
    return (
        sketches.withColumn("month", month_start("day"))
        .rollup("month", "day")
        .agg(level.alias("level"), hll_union_agg("sketch").alias("sketch"))
        .select(
            "level",
            coalesce("day", "month").alias("period_start"),
            hll_sketch_estimate("sketch").alias("approx_orders"),
        )
    )


def estimate_revenue_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of revenue per category and year."""
    estimates = percentile_approx(
        "revenue", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return orders.groupBy("category", "order_year").agg(
        count("*").alias("order_count"),
        *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def estimate_hot_ids(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all order ids in at least `min_share` of the rows, excluding any below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. It is
    sized to keep the error below `min_share` / 5, and the cutoff is midway between the two bounds.
    """
    num_counters = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        events.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(order_id, {num_counters})").alias("sketch"),
        )
    )
    # Group by a constant so empty input yields no rows; Spark cannot combine zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    return (
        merged.select("rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(col("count") >= col("rows") * (0.75 * min_share))
        .select(col("item").alias("order_id"), col("count").alias("approx_rows"))
    )


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of the event log and estimate distinct order counts from them."""
    sketches = daily_order_sketches(read_order_events(spark, data_dir))
    stored_sketches = tables.write_parquet(
        sketches, new_scratch_path(spark, "order_sketches")
    )
    return estimate_distinct_orders(stored_sketches)


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate order revenue quantiles per category and year."""
    return estimate_revenue_quantiles(read_priced_orders(spark, data_dir))


def approx_hot_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hot keys in the event log: placeholder and test ids that deduplication collapses."""
    return estimate_hot_ids(read_order_events(spark, data_dir))
