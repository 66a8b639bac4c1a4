"""Checks for problems hidden or introduced by deduplicating to one record per order."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lower,
    max_by,
    regexp_replace,
    struct,
    when,
)

from orderloom.functions.orders import CANCELLED
from orderloom.operators.barrier import with_columns_no_pushdown
from orderloom.operators.clean import filter_positive
from orderloom.operators.enrich import title_case
from orderloom.operators.parse import strip_text
from orderloom.operators.ranking import quantile, value_distribution
from orderloom.operators.skew import LookupTable
from orderloom.plans.records import (
    RECORD_SORT_KEYS,
    current_orders,
    read_priced_orders,
    get_latest_valid_with_last_record,
)
from orderloom.sources import tables
from orderloom.sources.scratch import materialize

_COMPARED_COLUMNS = {
    "order_date": "date_values",
    "category": "category_values",
    "qty": "qty_values",
    "amount": "amount_values",
}


def find_conflicts(records: DataFrame) -> DataFrame:
    """Return orders whose valid records conflict on date, category, quantity or price."""
    # Most versions differ only in status, so pre-aggregating makes the four distinct counts cheaper.
    variants = (
        strip_text(filter_positive(records))
        .groupBy("order_id", *_COMPARED_COLUMNS)
        .agg(
            count_distinct("record_id").alias("records"),
            F.max(struct(*RECORD_SORT_KEYS, "qty")).alias("kept"),
        )
        .transform(title_case, ["category"])
    )
    conflicts = (
        variants.groupBy("order_id")
        .agg(
            F.sum("records").alias("versions"),
            F.sum(col("qty").cast("decimal(19,0)") * col("records")).alias("units"),
            F.max("kept").alias("kept"),
            *(
                count_distinct(name).alias(alias)
                for name, alias in _COMPARED_COLUMNS.items()
            ),
        )
        .filter(greatest(*_COMPARED_COLUMNS.values()) > 1)
    )
    return conflicts.select(
        "order_id",
        "versions",
        *_COMPARED_COLUMNS.values(),
        col("kept.record_id").alias("kept_record_id"),
        (col("units") - col("kept.qty")).cast("long").alias("discarded_units"),
    )


def find_missed_cancellations(records: DataFrame) -> DataFrame:
    """Return orders staged as active whose latest record is a cancellation dropped by cleaning."""
    is_missed = (col("last_status") == CANCELLED) & (col("status") != CANCELLED)
    return (
        with_columns_no_pushdown(
            get_latest_valid_with_last_record(records), {"missed": is_missed}
        )
        .filter("missed")
        .select(
            "order_id",
            col("status").alias("staged_status"),
            "category",
            "revenue",
            col("last_record_id").alias("cancel_record_id"),
            col("last_ts").alias("cancelled_ts"),
        )
    )


def find_price_outliers(orders: DataFrame, factor: float = 10) -> DataFrame:
    """Return orders whose unit price is over `factor` times above or below the category median."""
    prices = materialize(orders.select("order_id", "category", "amount"))
    medians = (
        value_distribution(prices, ["category"], "amount")
        .groupBy("category")
        .agg(quantile("amount", Fraction(1, 2)).alias("median_amount"))
    )
    amount = col("amount")
    median = col("median_amount")
    direction = when(amount > median * factor, "high").when(
        amount * factor < median, "low"
    )
    return (
        LookupTable(medians, "category")
        .join_to(prices)
        .select("order_id", "category", amount, median, direction.alias("side"))
        .dropna(subset="side")
    )


def find_id_variants(orders: DataFrame) -> DataFrame:
    """Return staged orders whose IDs differ only in case or leading zeros.

    The load treats these IDs as separate orders and double-counts their revenue. `latest_order_id`
    is the variant with the latest record, and all other variants are flagged as `is_surplus`.
    """
    normalised_id = regexp_replace(lower("order_id"), "(?<![0-9])0+(?=[0-9])", "")
    staged = materialize(
        orders.select(
            normalised_id.alias("plain_id"),
            "order_id",
            "status",
            "revenue",
            *RECORD_SORT_KEYS,
        )
    )
    groups = staged.groupBy("plain_id").agg(
        count("*").alias("spellings"),
        max_by("order_id", struct(*RECORD_SORT_KEYS)).alias("latest_order_id"),
    )
    return (
        LookupTable(groups.filter(col("spellings") > 1), "plain_id")
        .join_to(staged)
        .withColumn("is_surplus", col("order_id") != col("latest_order_id"))
        .select(
            "order_id",
            "latest_order_id",
            "spellings",
            "status",
            "revenue",
            "is_surplus",
        )
    )


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order IDs for which keeping only the latest record discards information."""
    return find_conflicts(tables.order_records(spark, data_dir))


def missed_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations that never reach the staging table."""
    return find_missed_cancellations(tables.order_records(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with an implausible price, such as cents entered as whole units."""
    return find_price_outliers(read_priced_orders(spark, data_dir))


def order_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders staged more than once because of inconsistent ID formatting."""
    return find_id_variants(current_orders(spark, data_dir))
