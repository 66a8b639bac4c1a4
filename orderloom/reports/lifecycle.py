"""Order lifecycle reports on status transitions and their durations.

Functions that take `events` expect trimmed and enriched records. Redelivered duplicates are
allowed: they have the same sort key and status as the original, so they do not affect results.
"""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    lower,
    stack,
    struct,
    to_date,
    when,
    xxhash64,
)

from orderloom.functions.dates import explode_date_range, hours_between, month_start
from orderloom.functions.orders import DELIVERED, ON_HOLD, PAID, PENDING, SHIPPED
from orderloom.operators.dedup import dedup_earliest, dedup_latest
from orderloom.operators.enrich import add_order_day
from orderloom.operators.ranking import quantile, value_distribution
from orderloom.operators.sequences import collapse_runs, find_first_following_event
from orderloom.plans.records import RECORD_SORT_KEYS, read_order_events
from orderloom.reports.trends import FIRST_DAY, LAST_DAY

OPEN_STATUSES = (PENDING, PAID, ON_HOLD, SHIPPED)
# Inclusive upper bound of each lag bin, in days. Longer lags fall in the 31+ bin.
LAG_BINS = {"future": -1, "0-1": 1, "2-7": 7, "8-30": 30}


def get_status_transitions(events: DataFrame) -> DataFrame:
    """Return one row per status run of an order; `to_status` and `hours` are null for the last."""
    return collapse_runs(events, "order_id", RECORD_SORT_KEYS, ["status"]).select(
        "order_id",
        col("status").alias("from_status"),
        col("next_run.status").alias("to_status"),
        hours_between(col("ingestion_ts"), col("next_run.ingestion_ts")).alias("hours"),
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, distinct order count and mean duration of each status transition."""
    return (
        get_status_transitions(events)
        .dropna(subset="to_status")
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("order_count"),
            avg("hours").alias("mean_hours"),
        )
    )


def build_order_funnel(events: DataFrame) -> DataFrame:
    """Count the orders in each monthly cohort that were paid, then shipped and then delivered."""
    sort_key_by_status = {
        status: when(col("status") == status, struct(*RECORD_SORT_KEYS))
        for status in (PAID, SHIPPED, DELIVERED)
    }
    orders = find_first_following_event(
        events,
        "order_id",
        sort_key_by_status[PAID],
        sort_key_by_status[SHIPPED],
        F.min("ingestion_ts").alias("first_seen"),
        F.max(sort_key_by_status[DELIVERED]).alias("last_delivery"),
    )
    return orders.groupBy(month_start("first_seen").alias("cohort_month")).agg(
        count("*").alias("seen"),
        count("start").alias("paid"),
        count("follower").alias("shipped"),
        count_if(col("last_delivery") > col("follower")).alias("delivered"),
    )


def lead_times(events: DataFrame) -> DataFrame:
    """Return each order's `service_level` and `hours` from first shipment to the next delivery."""
    status = col("status")
    # Deliveries sort last on timestamp ties, so one at the same time as the shipment still counts.
    sort_key = struct(
        "ingestion_ts",
        (status == DELIVERED).alias("is_delivery"),
        "record_id",
        lower("ship_service_level").alias("service_level"),
    )
    orders = find_first_following_event(
        events.filter(status.isin(SHIPPED, DELIVERED)),
        "order_id",
        when(status == SHIPPED, sort_key),
        when(status == DELIVERED, sort_key),
    )
    return orders.dropna(subset="follower").select(
        "order_id",
        "start.service_level",
        hours_between(col("start.ingestion_ts"), col("follower.ingestion_ts")).alias(
            "hours"
        ),
    )


def lead_time_statistics(events: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median and exact p90 of lead times per service level."""
    order_count = col("occurrences")
    return (
        value_distribution(lead_times(events), ["service_level"], "hours")
        .groupBy("service_level")
        .agg(
            F.sum(order_count).alias("order_count"),
            (F.sum(col("hours") * order_count) / F.sum(order_count)).alias(
                "mean_hours"
            ),
            quantile("hours", Fraction(1, 2)).alias("median_hours"),
            quantile("hours", Fraction(9, 10)).alias("p90_hours"),
        )
    )


def compute_daily_backlog(
    events: DataFrame,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Count the orders in each of `statuses` at the end of every day from `first` to `last`.

    Only an order's latest record per day is needed, which limits even hot keys to one row per day.
    Each row adds 1 to its status and subtracts 1 from the previous status, and the backlog is the
    running total of these deltas.
    """
    day = col("backlog_day")
    dated_events = events.filter(to_date("ingestion_ts") <= last).withColumn(
        "backlog_day", greatest(to_date("ingestion_ts"), lit(first))
    )
    order_window = Window.partitionBy(xxhash64("order_id"), "order_id").orderBy(day)
    status_deltas = (
        dedup_latest(dated_events, ["order_id", "backlog_day"], RECORD_SORT_KEYS)
        .withColumn("former_status", lag("status").over(order_window))
        .select(day, stack(lit(2), "status", lit(1), "former_status", lit(-1)))
        .toDF("backlog_day", "status", "change")
        .filter(col("status").isin(*statuses))
    )
    date_spine = (
        events.sparkSession.range(1, numPartitions=1)
        .select(explode_date_range(first, last).alias("backlog_day"))
        .select(
            day, explode(lit(list(statuses))).alias("status"), lit(0).alias("change")
        )
    )
    running_total = F.sum("change").over(Window.partitionBy("status").orderBy(day))
    return (
        status_deltas.unionByName(date_spine)
        .groupBy(day, "status")
        .agg(F.sum("change").alias("change"))
        .select(day, "status", running_total.alias("open_orders"))
    )


def arrival_lags(events: DataFrame) -> DataFrame:
    """Bin orders by the days from their order date to their first record, per ingestion month."""
    first_records = add_order_day(
        dedup_earliest(events, ["order_id"], RECORD_SORT_KEYS)
    )
    lag_days = datediff(to_date("ingestion_ts"), "order_day")
    lag_bin = when(lag_days.isNull(), "undated")
    for label, max_lag in LAG_BINS.items():
        lag_bin = lag_bin.when(lag_days <= max_lag, label)
    bin_counts = first_records.groupBy(
        month_start("ingestion_ts").alias("ingestion_month"),
        lag_bin.otherwise("31+").alias("lag_band"),
    ).agg(count("*").alias("order_count"))
    monthly_total = F.sum("order_count").over(Window.partitionBy("ingestion_month"))
    return bin_counts.withColumn("share", col("order_count") / monthly_total)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status transitions in the log."""
    return count_transitions(read_order_events(spark, data_dir))


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment, shipping and delivery funnel for each monthly cohort of orders."""
    return build_order_funnel(read_order_events(spark, data_dir))


def fulfilment_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lead time from shipping to delivery for each service level."""
    return lead_time_statistics(read_order_events(spark, data_dir))


def open_order_backlog(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Report the end-of-day order count for each open status."""
    return compute_daily_backlog(read_order_events(spark, data_dir), first, last)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late orders first arrive, which determines the lookback window for reruns."""
    return arrival_lags(read_order_events(spark, data_dir))
