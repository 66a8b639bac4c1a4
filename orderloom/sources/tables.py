"""Parquet table I/O. The four input tables are stored as `<name>.parquet` in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom import schemas
from orderloom.sources.files import require_replaceable


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and return the written table."""
    require_replaceable(df.sparkSession, path, "parquet")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, uncleaned order version log. Rows sharing a `record_id` are duplicates."""
    return _read_table(spark, data_dir, "order_records", schemas.ORDER_RECORDS)


def order_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical order snapshot (one row per `order_id`), the baseline for merges."""
    return _read_table(spark, data_dir, "order_snapshot", schemas.ORDER_SNAPSHOT)


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the physical lines of the delivered CSV files, including headers."""
    return _read_table(spark, data_dir, "order_feed", schemas.ORDER_FEED)


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery manifest, with one row per expected file."""
    return _read_table(spark, data_dir, "feed_files", schemas.FEED_FILES)
