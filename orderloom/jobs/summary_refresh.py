"""Incrementally maintain a monthly summary of the staging table.

Each batch adds its newer orders to their groups and subtracts the versions they supersede, so the
cost scales with the batch size and the summary never needs a full recompute.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import DecimalType

from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.functions.money import exact_part, from_parts, inexact_part
from orderloom.jobs.upsert import compare_with_stored
from orderloom.plans.records import get_latest_valid_records, build_snapshot_staging
from orderloom.schemas import DOUBLE, INT, LONG, STAGING, SUMMARY_KEY, TEXT, struct_of
from orderloom.sources import tables
from orderloom.sources.scratch import materialize, new_scratch_path
from orderloom.sources.store import Store, Table, Transaction

STAGED_RECORDS = Table(
    "orders_staging", struct_of(STAGING, record_id=LONG), ("order_id",)
)

# NaN and infinity cannot be subtracted back out of a total. Orders with such a revenue are counted
# in separate rows keyed by `inexact_revenue`, and rolled up into their group at read time.
_GROUP_KEY = (*SUMMARY_KEY, "inexact_revenue")
_TOTALS = {
    "total_orders": LONG,
    "total_units": LONG,
    "exact_revenue": DecimalType(38, 2),
}
RUNNING_SUMMARY = Table(
    "orders_summary",
    struct_of(
        category=TEXT,
        order_year=INT,
        order_month=INT,
        inexact_revenue=DOUBLE,
        **_TOTALS,
    ),
    _GROUP_KEY,
    first_buckets=1,
)

BATCH_STARTS = (datetime(2023, 4, 1), datetime(2024, 1, 1))


def initialise_summary(store: Store, orders: DataFrame) -> None:
    """Overwrite the store with `orders` (one staging row per order) and their summary."""
    with store.transaction() as transaction:
        transaction.replace(STAGED_RECORDS, orders.withColumn("record_id", lit(None)))
        reset_summary(transaction, transaction.read(STAGED_RECORDS))


def merge_batch(
    transaction: Transaction,
    records: DataFrame,
    version: Sequence[str] = ("ingestion_ts",),
) -> None:
    """Upsert a batch of records into staging and update the affected summary groups.

    A stored order is replaced only by one with a strictly greater `version`, so reapplying a batch
    is idempotent. Groups left without orders are deleted.
    """
    summary_cols = [*SUMMARY_KEY, "qty", "revenue"]
    incoming = materialize(get_latest_valid_records(records))
    compared = compare_with_stored(
        transaction, STAGED_RECORDS, incoming, version, summary_cols
    )
    upserts = materialize(compared.filter("is_newer"))
    transaction.upsert(STAGED_RECORDS, upserts)
    apply_summary_deltas(
        transaction, upserts, upserts.filter(isnotnull("former")).select("former.*")
    )


def reset_summary(transaction: Transaction, orders: DataFrame) -> None:
    """Overwrite the summary with the totals of `orders`."""
    transaction.replace(RUNNING_SUMMARY, _aggregate_deltas(_compute_deltas(orders, 1)))


def apply_summary_deltas(
    transaction: Transaction, added: DataFrame, removed: DataFrame
) -> None:
    """Add the `added` orders to their group totals and subtract the `removed` ones."""
    deltas = materialize(
        _aggregate_deltas(_compute_deltas(added, 1).union(_compute_deltas(removed, -1)))
    )
    existing = transaction.read(RUNNING_SUMMARY, among=deltas)
    totals = materialize(_aggregate_deltas(deltas.unionByName(existing)))
    transaction.upsert(RUNNING_SUMMARY, totals, delete=col("total_orders") == 0)


def stored_summary(store: Store) -> DataFrame:
    """Return the summary as of the last commit, with one row per category and month."""
    inexact_total = F.sum(col("inexact_revenue") * col("total_orders"))
    return (
        store.read(RUNNING_SUMMARY)
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_units").alias("total_units"),
            from_parts(F.sum("exact_revenue"), inexact_total).alias("total_revenue"),
        )
    )


def _compute_deltas(orders: DataFrame, sign: int) -> DataFrame:
    revenue = col("revenue")
    return orders.select(
        *SUMMARY_KEY,
        inexact_part(revenue).alias("inexact_revenue"),
        lit(sign).alias("total_orders"),
        (col("qty") * sign).alias("total_units"),
        exact_part(revenue * sign).alias("exact_revenue"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in _TOTALS)
    return deltas.groupBy(*_GROUP_KEY).agg(*totals)


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, batch_starts: Sequence[datetime] = BATCH_STARTS
) -> DataFrame:
    """Initialise from the snapshot, then apply the order log in batches split at `batch_starts`."""
    store = Store(spark, new_scratch_path(spark, "summary"))
    initialise_summary(
        store, build_snapshot_staging(tables.order_snapshot(spark, data_dir))
    )
    remaining = tables.order_records(spark, data_dir)
    for batch_end in (*batch_starts, None):
        in_batch = (
            lit(True)
            if batch_end is None
            else col("ingestion_ts") < timestamp_ntz_literal(batch_end)
        )
        with store.transaction() as transaction:
            merge_batch(transaction, remaining.filter(in_batch))
        remaining = remaining.filter(~in_batch)
    return stored_summary(store)
