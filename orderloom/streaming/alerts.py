"""Alerts for paid orders that are neither shipped nor cancelled by their deadline.

The current time is the maximum `ingestion_ts` seen so far, not the wall clock, so replays produce
the same alerts. Paid but unresolved orders stay on a watch list until their deadline passes.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.orders import CANCELLED, DELIVERED, PAID, SHIPPED
from orderloom.plans.records import enriched_records
from orderloom.schemas import TEXT, TIMESTAMP, struct_of
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Table, Transaction
from orderloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    start_store_stream,
    stream_records,
)

_MILESTONES_SCHEMA = struct_of(order_id=TEXT, paid_ts=TIMESTAMP, resolved_ts=TIMESTAMP)

UNSHIPPED_ALERTS = Table("unshipped_alerts", _MILESTONES_SCHEMA, ("order_id",))
WATCH_LIST = Table("watch_list", _MILESTONES_SCHEMA, ("order_id",), first_buckets=1)


def get_order_milestones(records: DataFrame) -> DataFrame:
    """Return each order's first paid, first resolved and last seen timestamps.

    Duplicate deliveries do not affect the result.
    """
    status = col("status")
    ingestion_ts = col("ingestion_ts")
    return (
        enriched_records(records)
        .groupBy("order_id")
        .agg(
            F.min(when(status == PAID, ingestion_ts)).alias("paid_ts"),
            F.min(when(status.isin(SHIPPED, DELIVERED, CANCELLED), ingestion_ts)).alias(
                "resolved_ts"
            ),
            F.max(ingestion_ts).alias("seen_ts"),
        )
    )


def update_alerts(
    transaction: Transaction, milestones: DataFrame, allowed: timedelta
) -> None:
    """Apply updated `milestones`: upsert alerts for overdue orders and delete invalidated ones."""
    batch_df = materialize(milestones)
    batch_max_ts = batch_df.agg(F.max("seen_ts").cast("string")).first()[0]
    if batch_max_ts is None:
        return
    stream_time = transaction.notes["clock"] = max(
        batch_max_ts, transaction.notes.get("clock", batch_max_ts)
    )
    deadline = col("paid_ts") + lit(allowed)
    is_unresolved = isnotnull("paid_ts") & (
        isnull("resolved_ts") | (col("resolved_ts") > deadline)
    )
    is_overdue = is_unresolved & (deadline < lit(stream_time).cast(TIMESTAMP))

    changed_df = batch_df.select(*_MILESTONES_SCHEMA.names)
    unchanged_df = transaction.read(WATCH_LIST).join(changed_df, "order_id", "anti")
    candidates_df = changed_df.unionByName(unchanged_df)
    existing_alerts_df = transaction.read(UNSHIPPED_ALERTS, among=changed_df)
    retractions_df = changed_df.filter(~is_overdue).join(
        existing_alerts_df, "order_id", "semi"
    )
    alert_updates_df = materialize(
        candidates_df.filter(is_overdue).unionByName(retractions_df)
    )
    transaction.upsert(UNSHIPPED_ALERTS, alert_updates_df, delete=~is_overdue)
    transaction.replace(WATCH_LIST, candidates_df.filter(is_unresolved & ~is_overdue))


def start_unshipped_alerts(
    spark: SparkSession,
    source: str,
    target: str,
    pace: Pace = AVAILABLE_NOW,
    allowed: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """Stream alerts to the store at `target` for orders not resolved within `allowed` of payment."""
    milestones = get_order_milestones(stream_records(spark, source, pace))
    return start_store_stream(
        milestones, partial(update_alerts, allowed=allowed), target, pace
    )
