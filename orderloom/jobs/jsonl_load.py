"""Load published staging shards into a month-partitioned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from orderloom.functions.money import sum_money
from orderloom.functions.numbers import is_finite
from orderloom.plans.records import current_orders
from orderloom.schemas import PERIOD, STAGING
from orderloom.sources.jsonl import validate_jsonl, write_jsonl
from orderloom.sources.partitioned import read_by_month, write_by_month
from orderloom.sources.scratch import materialize, new_scratch_path, scratch_scope


class SchemaMismatchError(ValueError):
    """Raised when a line in a shard does not match the staging schema."""


def load_staging_shards(spark: SparkSession, shards_path: str, table_path: str) -> None:
    """Overwrite the table with the JSONL shards, or raise before writing if any line is invalid."""
    validated = validate_jsonl(spark, shards_path, STAGING, nullable=PERIOD)
    with scratch_scope():
        rows = materialize(
            validated.withColumn("line", when(~col("fits"), col("line")))
        )
        invalid_count, example = rows.agg(count("line"), F.min("line")).first()
        if invalid_count:
            raise SchemaMismatchError(
                f"{invalid_count} lines do not fit the staging schema, such as: {example}"
            )
        write_by_month(rows.select(*STAGING.names), table_path)


def control_totals(orders: DataFrame) -> DataFrame:
    """Compute totals per order month for reconciling two copies of the staging rows."""
    has_finite_revenue = is_finite("revenue")
    return orders.groupBy(*PERIOD).agg(
        count("*").alias("total_orders"),
        F.sum("qty").alias("total_units"),
        sum_money(when(has_finite_revenue, col("revenue"))).alias("finite_revenue"),
        count_if(~has_finite_revenue).alias("nonfinite_orders"),
        F.max("ingestion_ts").alias("last_ingestion_ts"),
    )


def staging_jsonl_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current orders as shards, load them, and return the table's control totals."""
    shards_path = new_scratch_path(spark, "shards")
    table_path = new_scratch_path(spark, "orders_staging")
    write_jsonl(current_orders(spark, data_dir).select(*STAGING.names), shards_path)
    load_staging_shards(spark, shards_path, table_path)
    return control_totals(read_by_month(spark, table_path, STAGING))
