"""Parquet tables partitioned by order year and month."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderloom.functions.dates import Month
from orderloom.schemas import PERIOD
from orderloom.sources.files import require_replaceable
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.tables import write_parquet


def _write(df: DataFrame, path: str, overwrite_mode: str) -> None:
    # Rebalance so large partitions are split across tasks and small ones produce a single file.
    (
        df.hint("rebalance", *PERIOD)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy(*PERIOD)
        .parquet(path)
    )


def write_by_month(df: DataFrame, path: str) -> None:
    """Overwrite the whole table. Undated rows are written to a separate partition."""
    require_replaceable(df.sparkSession, path, "parquet")
    _write(df, path, "static")


def overwrite_month_partitions(
    df: DataFrame, path: str, months: Collection[Month]
) -> None:
    """Overwrite the given (year, month) partitions with the matching rows of `df`.

    Other partitions are unchanged. A requested partition with no matching rows is emptied.
    """
    with scratch_scope():
        replacement_df = materialize(df.filter(in_months(months)))
        _write(replacement_df, path, "dynamic")
        written_months = {
            tuple(row) for row in replacement_df.select(*PERIOD).distinct().collect()
        }
    empty_df = df.drop(*PERIOD).limit(0)
    for year, month in set(months) - written_months:
        write_parquet(empty_df, f"{path}/order_year={year}/order_month={month}")


def in_months(months: Collection[Month]) -> Column:
    """Return a predicate matching the given (year, month) pairs; it is false for undated rows."""
    period = col("order_year") * 100 + col("order_month")
    return period.isin([year * 100 + month for year, month in months]).eqNullSafe(True)


def read_by_month(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table with its columns in the order of `schema`."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
