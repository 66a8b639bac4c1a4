"""Tuning settings, read from the Spark session so that `--conf` can override them."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES_SETTING = "spark.orderloom.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.orderloom.hotKeyRows"
BUCKET_BYTES_SETTING = "spark.orderloom.bucketBytes"
SORT_ROWS_SETTING = "spark.orderloom.sortRows"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a broadcast lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 * 2**20)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, "50000"))


def get_max_bucket_bytes(spark: SparkSession) -> int:
    """Return the bucket size, in bytes, above which a stored table is rebucketed."""
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(128 * 2**20)))


def get_sort_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for sort-based deduplication."""
    return int(spark.conf.get(SORT_ROWS_SETTING, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply defaults for Spark settings that the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(defaults[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
