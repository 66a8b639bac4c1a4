"""Line count reconciliation and date format checks for the order feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, month, to_date, when

from orderloom.functions.dates import detect_date_layout
from orderloom.functions.orders import is_valid
from orderloom.operators.enrich import add_order_day
from orderloom.operators.parse import drop_malformed, parse_lines
from orderloom.plans.feed import drop_headers, read_feed_lines, line_counts
from orderloom.sources import tables


def reconcile_line_counts(feed: DataFrame) -> DataFrame:
    """Account for every line of each file: header, rejected, filtered, superseded or staged."""
    # Group valid lines by order, attributing each order to its last file. Group the rest by file.
    valid, file_id = is_valid(), col("file_id")
    outcome_counts = (
        parse_lines(drop_headers(feed))
        .groupBy(when(valid, col("order_id")).alias("order_id"), when(~valid, file_id))
        .agg(F.max(file_id).alias("file_id"), *line_counts())
        .groupBy(file_id)
        .agg(
            F.sum("rejected").alias("rejected"),
            F.sum("filtered").alias("filtered"),
            count("order_id").alias("staged"),
        )
    )
    superseded = (
        col("total_lines") - 1 - col("rejected") - col("filtered") - col("staged")
    )
    return (
        feed.groupBy(file_id)
        .agg(count("*").alias("total_lines"))
        .join(outcome_counts, "file_id", "left")
        .fillna(0)
        .withColumn("superseded", superseded)
        .select(
            "file_id", "total_lines", "rejected", "filtered", "superseded", "staged"
        )
    )


def audit_dates(lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Count well-formed lines, ambiguous dates and future dates per sender and date format.

    A date is ambiguous if swapping day and month would give another valid date, and in the future
    if it is after the day on which its file landed.
    """
    day = col("order_day")
    line_count = col("count")
    # Pre-aggregate by file, day and format so that a large file cannot skew the join.
    daily_counts = (
        add_order_day(drop_malformed(parse_lines(lines)))
        .groupBy(
            "file_id",
            day,
            detect_date_layout(col("order_date"), day).alias("date_format"),
        )
        .count()
    )
    is_swappable = (dayofmonth(day) <= 12) & (dayofmonth(day) != month(day))
    is_ambiguous = col("date_format").isin("mdy", "dmy") & is_swappable
    is_future = day > to_date("landed_ts")
    return (
        daily_counts.join(feed_files, "file_id", "left")
        .groupBy("sender", "date_format")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(when(is_ambiguous, line_count).otherwise(0)).alias("ambiguous_lines"),
            F.sum(when(is_future, line_count).otherwise(0)).alias("future_lines"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's line counts for a full load."""
    return reconcile_line_counts(tables.order_feed(spark, data_dir))


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sender's date formats, with counts of unparseable, ambiguous and future dates."""
    return audit_dates(
        read_feed_lines(spark, data_dir), tables.feed_files(spark, data_dir)
    )
