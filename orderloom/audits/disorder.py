"""Profile out-of-order records in the order log.

A stream drops records that lag the latest timestamp seen by more than its watermark delay.
This audit counts how many records a given watermark would drop.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from orderloom.operators.ranking import running_max
from orderloom.sources import tables

ALLOWED_LATENESS_HOURS = (0, 1, 6, 24, 3 * 24, 7 * 24, 30 * 24, 90 * 24, 365 * 24)


def count_late_records(
    records: DataFrame, allowed_hours: Sequence[int] = ALLOWED_LATENESS_HOURS
) -> DataFrame:
    """Return the count and fraction of records that exceed each allowed lateness.

    Lateness is how far a record's timestamp lags the latest timestamp before it in the log.
    """
    log = records.select("record_id", "ingestion_ts").distinct()
    lateness = col("newest") - col("ingestion_ts")
    threshold_stats = []
    for hours in allowed_hours:
        late_count = count_if(lateness > lit(timedelta(hours=hours)))
        threshold_stats.append(
            struct(
                lit(hours).alias("allowed_hours"),
                late_count.alias("late_records"),
                try_divide(late_count, count("*")).alias("late_share"),
            )
        )
    return (
        running_max(log, ["record_id"], "ingestion_ts", "newest")
        .agg(array(*threshold_stats).alias("rows"))
        .select(inline("rows"))
    )


def log_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log records that would be dropped by watermark delays of up to a year."""
    return count_late_records(tables.order_records(spark, data_dir))
