"""Streaming jobs that process CSV files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from orderloom.jobs.ingest import load_lines
from orderloom.operators.parse import parse_lines
from orderloom.plans.feed import line_counts
from orderloom.schemas import DATE, DOUBLE, LONG, TEXT, struct_of
from orderloom.sources.csv_files import number_lines, stream_raw_lines
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Table, Transaction
from orderloom.streaming.runner import (
    BATCH_METADATA_KEY,
    AVAILABLE_NOW,
    Pace,
    file_source_options,
    start_store_stream,
)

_SENDER_DAY_FIELDS = {"sender": TEXT, "landed_day": DATE}
_COUNT_FIELDS = {"data_lines": LONG, "rejected": LONG, "filtered": LONG}

SENDER_REJECTS = Table(
    "sender_rejects",
    struct_of(**_SENDER_DAY_FIELDS, **_COUNT_FIELDS, reject_rate=DOUBLE),
    (*_SENDER_DAY_FIELDS,),
    first_buckets=1,
)


def start_feed_to_staging(
    spark: SparkSession, inbox: str, target: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest row per order into the store at `target` and quarantine malformed lines.

    Uses the same tables as the incremental load, treating each micro-batch as a run.
    """

    def process_batch(transaction: Transaction, raw_lines: DataFrame) -> None:
        load_lines(
            transaction,
            number_lines(raw_lines),
            run=transaction.notes[BATCH_METADATA_KEY] + 1,
        )

    raw_lines = stream_raw_lines(spark, inbox, **file_source_options(pace))
    return start_store_stream(raw_lines, process_batch, target, pace)


def start_sender_rejects(
    spark: SparkSession,
    inbox: str,
    feed_files: DataFrame,
    target: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that counts rejected and filtered lines per sender and landing date.

    `feed_files` is the delivery manifest; files missing from it get a null sender and date.
    """

    def process_batch(transaction: Transaction, raw_lines: DataFrame) -> None:
        update_reject_counts(transaction, number_lines(raw_lines), feed_files)

    raw_lines = stream_raw_lines(spark, inbox, **file_source_options(pace))
    return start_store_stream(raw_lines, process_batch, target, pace)


def update_reject_counts(
    transaction: Transaction, lines: DataFrame, feed_files: DataFrame
) -> None:
    """Add the counts for new lines to the stored totals.

    Lines are aggregated per file before joining the manifest, so large files cannot skew the join.
    """
    manifest_df = feed_files.select(
        "file_id", "sender", to_date("landed_ts").alias("landed_day")
    )
    file_counts_df = parse_lines(lines).groupBy("file_id").agg(*line_counts())
    new_counts_df = materialize(
        file_counts_df.join(manifest_df, "file_id", "left").drop("file_id")
    )
    existing_counts_df = transaction.read(SENDER_REJECTS, among=new_counts_df)
    totals_df = (
        new_counts_df.unionByName(existing_counts_df.drop("reject_rate"))
        .groupBy(*_SENDER_DAY_FIELDS)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_FIELDS))
        .withColumn("reject_rate", col("rejected") / col("data_lines"))
    )
    transaction.upsert(SENDER_REJECTS, materialize(totals_df))
