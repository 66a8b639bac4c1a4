"""Streaming jobs that clean and aggregate order records as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.money import sum_money
from orderloom.functions.numbers import is_finite
from orderloom.functions.orders import CANCELLED, is_valid
from orderloom.jobs.summary_refresh import merge_batch
from orderloom.operators.clean import filter_positive
from orderloom.plans.records import RECORD_SORT_KEYS, enriched_records
from orderloom.schemas import CLEAN_RECORDS, DOUBLE, LONG, TIMESTAMP, struct_of
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Table, Transaction
from orderloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    dedup_record_stream,
    start,
    start_store_stream,
    stream_records,
)

INTAKE_WINDOWS = Table(
    "intake_windows",
    struct_of(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        record_count=LONG,
        valid_records=LONG,
        cancelled_records=LONG,
        valid_revenue=DOUBLE,
    ),
    ("window_start",),
    first_buckets=1,
)


def start_clean_records(
    spark: SparkSession, source: str, target: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Enrich and append each valid record exactly once, no matter how late duplicates arrive."""
    valid_df = filter_positive(stream_records(spark, source, pace))
    clean_df = enriched_records(dedup_record_stream(valid_df)).select(
        *CLEAN_RECORDS.names
    )
    writer = clean_df.writeStream.format("parquet").option(
        "path", f"{target}/clean_records"
    )
    return start(spark, writer, target, pace)


def read_clean_records(spark: SparkSession, target: str) -> DataFrame:
    """Read the records that `start_clean_records` has committed under `target`."""
    return spark.read.schema(CLEAN_RECORDS).parquet(f"{target}/clean_records")


def start_monthly_summary(
    spark: SparkSession, source: str, target: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update the monthly summary; read it with `summary_refresh.stored_summary`.

    A newer record retracts its order from the previous group, which a streaming aggregation
    cannot do.
    """
    process_batch = partial(merge_batch, version=RECORD_SORT_KEYS)
    return start_store_stream(
        stream_records(spark, source, pace), process_batch, target, pace
    )


def aggregate_intake_windows(records: DataFrame, length: str, slide: str) -> DataFrame:
    """Deduplicate records and aggregate counts and revenue per sliding `ingestion_ts` window."""
    facts_df = enriched_records(records).select(
        "record_id",
        "ingestion_ts",
        is_valid().alias("valid"),
        (col("status") == CANCELLED).alias("cancelled"),
        when(is_valid() & is_finite("revenue"), col("revenue")).alias("revenue"),
    )
    return (
        dedup_record_stream(facts_df)
        .groupBy(window("ingestion_ts", length, slide))
        .agg(
            count("*").alias("record_count"),
            count_if("valid").alias("valid_records"),
            count_if("cancelled").alias("cancelled_records"),
            sum_money("revenue").alias("valid_revenue"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select(*INTAKE_WINDOWS.schema.names)
    )


def start_intake_windows(
    spark: SparkSession,
    source: str,
    target: str,
    pace: Pace = AVAILABLE_NOW,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Stream record counts and revenue per sliding window to the store at `target`."""

    def process_batch(transaction: Transaction, changed_windows: DataFrame) -> None:
        transaction.upsert(INTAKE_WINDOWS, materialize(changed_windows))

    windows = aggregate_intake_windows(
        stream_records(spark, source, pace), length, slide
    )
    return start_store_stream(windows, process_batch, target, pace)
