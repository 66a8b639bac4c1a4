"""Detect bursts of updates to an order id, such as those from retries or shared placeholder ids.

Spark's session windows would shuffle all records for a hot key to one task and, without a
watermark, re-emit every session in each batch. Instead, each batch is pre-aggregated by id and
tumbling window. The window length equals the maximum gap within a burst, so records in one window
always belong to the same session, and the time range bounds the number of windows per id. The
windows are then merged with the stored spans.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lag, lead, lit, window
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.parse import strip_text
from orderloom.operators.skew import spread
from orderloom.schemas import LONG, TEXT, TIMESTAMP, struct_of
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Store, Table, Transaction
from orderloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    dedup_record_stream,
    start_store_stream,
    stream_records,
)

# Spans below the burst threshold are retained because late records can extend or merge them. For
# the same reason the table is keyed by order only: all of an order's spans are replaced together.
ACTIVITY_SPANS = Table(
    "activity_spans",
    struct_of(order_id=TEXT, first_ts=TIMESTAMP, last_ts=TIMESTAMP, record_count=LONG),
    ("order_id",),
)


def aggregate_spans_by_window(records: DataFrame, gap: timedelta) -> DataFrame:
    """Compute the time span and record count per order and tumbling window of length `gap`."""
    return (
        strip_text(records, ["order_id"])
        .groupBy("order_id", window("ingestion_ts", f"{gap.total_seconds():f} seconds"))
        .agg(
            F.min("ingestion_ts").alias("first_ts"),
            F.max("ingestion_ts").alias("last_ts"),
            count("*").alias("record_count"),
        )
        .drop("window")
    )


def merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each order's spans into sessions where they overlap or are at most `gap` apart.

    Only the last span of each session is kept, with the order's running totals. Session values are
    derived from consecutive rows, so tasks need no aggregation hash table of all their sessions.
    """
    order_window = Window.partitionBy("order_id").orderBy("first_ts")
    running_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    session_ends_df = spans.withColumns(
        {
            "earliest_ts": F.min("first_ts").over(running_window),
            "reached_ts": F.max("last_ts").over(running_window),
            "records": F.sum("record_count").over(running_window),
            "next_ts": lead("first_ts").over(order_window),
        }
    ).filter(isnull("next_ts") | (col("next_ts") - col("reached_ts") > lit(gap)))
    return session_ends_df.select(
        "order_id",
        coalesce(lag("next_ts").over(order_window), "earliest_ts").alias("first_ts"),
        col("reached_ts").alias("last_ts"),
        (col("records") - lag("records", default=0).over(order_window)).alias(
            "record_count"
        ),
    )


def start_order_bursts(
    spark: SparkSession,
    source: str,
    target: str,
    pace: Pace = AVAILABLE_NOW,
    gap: timedelta = timedelta(minutes=60),
) -> StreamingQuery:
    """Stream each order's activity spans to the store at `target`; read with `stored_bursts`."""

    def process_batch(transaction: Transaction, new_records: DataFrame) -> None:
        new_spans_df = aggregate_spans_by_window(new_records, gap)
        if not transaction.is_empty(ACTIVITY_SPANS):
            new_spans_df = materialize(new_spans_df)
        existing_spans_df = transaction.read(ACTIVITY_SPANS, among=new_spans_df)
        # Spark would coalesce partitions by compressed size, but sorting needs far more memory.
        spans = spread(existing_spans_df.unionByName(new_spans_df), "order_id")
        transaction.upsert(ACTIVITY_SPANS, merge_spans(spans, gap), among=new_spans_df)

    records = stream_records(spark, source, pace).select(
        "record_id", "order_id", "ingestion_ts"
    )
    return start_store_stream(dedup_record_stream(records), process_batch, target, pace)


def stored_bursts(store: Store, min_records: int = 3) -> DataFrame:
    """Read bursts of at least `min_records` records as of the last commit, including open ones."""
    return store.read(ACTIVITY_SPANS).filter(col("record_count") >= min_records)
