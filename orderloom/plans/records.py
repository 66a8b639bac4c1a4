"""Pipelines that reduce the typed log of order versions to one current row per order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from orderloom.functions.dates import detect_date_layout
from orderloom.functions.numbers import is_finite
from orderloom.functions.orders import USUAL_STATUSES, is_valid
from orderloom.functions.text import tidy, title
from orderloom.operators import clean, dedup, summary
from orderloom.operators.enrich import add_order_period, enrich
from orderloom.operators.parse import strip_text
from orderloom.schemas import STAGING, TEXT_FIELDS
from orderloom.sources import tables

# Sorts the versions of an order from earliest to latest.
RECORD_SORT_KEYS = ("ingestion_ts", "record_id")

_NON_KEY_TEXT_FIELDS = [name for name in TEXT_FIELDS if name != "order_id"]


def dedup_records(records: DataFrame) -> DataFrame:
    """Deduplicate by `record_id`. Redelivered rows are identical, so any one can be kept."""
    return dedup.dedup_by_key(records, "record_id")


def enriched_records(records: DataFrame) -> DataFrame:
    """Trim and enrich every row, valid or not. Duplicates are kept, so there is no shuffle."""
    return enrich(strip_text(records))


def get_latest_valid_records(records: DataFrame) -> DataFrame:
    """Return each order's latest valid record: the staging columns, followed by `record_id`.

    Only `order_id` is trimmed before deduplication; other trimming and enrichment run after it.
    """
    return (
        records.transform(clean.filter_positive)
        .transform(strip_text, ["order_id"])
        .transform(dedup.dedup_latest, ["order_id"], RECORD_SORT_KEYS)
        .transform(strip_text, _NON_KEY_TEXT_FIELDS)
        .transform(enrich)
        .select(*STAGING.names, "record_id")
    )


def get_latest_valid_with_last_record(records: DataFrame) -> DataFrame:
    """Return the rows of `get_latest_valid_records` with each order's last record, valid or not.

    That record is added as `last_status`, `last_ts` and `last_record_id`. Cancellations and returns
    often have no positive quantity, so only the last record reliably gives the final status.
    """
    sort_key = struct(*RECORD_SORT_KEYS)
    non_key_cols = [name for name in records.columns if name != "order_id"]
    latest_per_order = (
        strip_text(records, ["order_id"])
        .groupBy(dedup.prepend_key_hash("order_id"))
        .agg(
            *(
                max_by(name, when(is_valid(), sort_key)).alias(name)
                for name in non_key_cols
            ),
            F.max(struct(*RECORD_SORT_KEYS, "status")).alias("last"),
        )
        .filter(col("record_id").isNotNull())
    )
    return enrich(strip_text(latest_per_order, _NON_KEY_TEXT_FIELDS)).select(
        *STAGING.names,
        "record_id",
        title(tidy(col("last.status")), USUAL_STATUSES).alias("last_status"),
        col("last.ingestion_ts").alias("last_ts"),
        col("last.record_id").alias("last_record_id"),
    )


def build_snapshot_staging(snapshot: DataFrame) -> DataFrame:
    """Build staging rows from a snapshot with one row per order, leaving order IDs unchanged."""
    valid_orders = clean.filter_positive(snapshot)
    return enrich(strip_text(valid_orders, _NON_KEY_TEXT_FIELDS)).select(*STAGING.names)


def read_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full log, trimmed and enriched, for analyses that are unaffected by duplicates."""
    return enriched_records(tables.order_records(spark, data_dir))


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated records with normalised labels, revenue, flags, year and month."""
    return enriched_records(dedup_records(tables.order_records(spark, data_dir)))


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest valid record in the log as a staging row."""
    return get_latest_valid_records(tables.order_records(spark, data_dir))


def read_priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read current orders with finite revenue, since one NaN would propagate through a report."""
    return current_orders(spark, data_dir).filter(is_finite("revenue"))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count, units and revenue of current orders by category and month."""
    return summary.monthly_summary(current_orders(spark, data_dir))


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order date of every record and detect its source format."""
    records = dedup_records(tables.order_records(spark, data_dir))
    return add_order_period(strip_text(records, ["order_date"])).select(
        "record_id",
        detect_date_layout(col("order_date"), col("order_day")).alias("date_format"),
        "order_day",
        "order_year",
        "order_month",
    )


def drop_cancelled_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log without cancellations that have neither quantity nor amount."""
    return clean.drop_cancelled_empty(tables.order_records(spark, data_dir))


def compact_log(records: DataFrame) -> DataFrame:
    """Return the latest raw record per `order_key`, valid or not, with its `versions` count."""
    latest = max_by(struct(*records.columns), struct(*RECORD_SORT_KEYS))
    return (
        dedup_records(records)
        .withColumn("order_key", tidy("order_id"))
        .groupBy(dedup.prepend_key_hash("order_key"))
        .agg(latest.alias("latest"), count("*").alias("versions"))
        .select("order_key", "latest.*", "versions")
    )


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the latest record per order, without cleaning it first."""
    return compact_log(tables.order_records(spark, data_dir))
