"""Upsert newer order versions into a stored staging table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from orderloom.plans.records import current_orders, build_snapshot_staging
from orderloom.schemas import STAGING, TEXT, struct_of
from orderloom.sources import tables
from orderloom.sources.scratch import materialize, new_scratch_path
from orderloom.sources.store import Store, Table, Transaction

STAGED_ORDERS = Table("orders_staging", STAGING, ("order_id",))
MERGE_ACTIONS = Table(
    "merge_actions",
    struct_of(order_id=TEXT, action=TEXT),
    ("order_id",),
    first_buckets=1,
)


def compare_with_stored(
    transaction: Transaction,
    table: Table,
    orders: DataFrame,
    version: Sequence[Column | str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Left-join incoming orders (one row per order) to their stored rows and compare versions.

    `former` holds the stored row's `version` and `keep` columns, or null for a new order.
    `is_newer` is true if the order is new or has a strictly greater `version`. `orders` is read
    twice, so it should be materialized.
    """
    existing = transaction.read(table, among=orders)
    version_struct = struct(*version).alias("version")
    stored_versions = existing.select(
        "order_id", struct(version_struct, *keep).alias("former")
    )
    is_newer = col("former").isNull() | (version_struct > col("former.version"))
    return orders.join(stored_versions, "order_id", "left").withColumn(
        "is_newer", is_newer
    )


def initialise_staging(store: Store, orders: DataFrame) -> None:
    """Overwrite the staging table with `orders` (one row per order)."""
    with store.transaction() as transaction:
        transaction.replace(STAGED_ORDERS, orders)
        transaction.clear(MERGE_ACTIONS)


def merge_orders(store: Store, orders: DataFrame) -> None:
    """Insert new orders and update those stored with an earlier `ingestion_ts`.

    Only the buckets containing these orders are read. The merge is atomic, and repeating it leaves
    the orders unchanged.
    """
    action = (
        when(col("former").isNull(), "inserted")
        .when(col("is_newer"), "updated")
        .otherwise("stale")
    )
    with store.transaction() as transaction:
        incoming = materialize(orders)
        compared = materialize(
            compare_with_stored(transaction, STAGED_ORDERS, incoming, ["ingestion_ts"])
        )
        transaction.upsert(STAGED_ORDERS, compared.filter("is_newer"))
        transaction.replace(MERGE_ACTIONS, compared.withColumn("action", action))


def merged_staging(store: Store) -> DataFrame:
    """Return the staging table with each order's `action` from the last merge."""
    snapshot = store.snapshot()
    merged = snapshot.read(STAGED_ORDERS).join(
        snapshot.read(MERGE_ACTIONS), "order_id", "left"
    )
    return merged.fillna({"action": "untouched"})


def staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise staging from the snapshot, upsert the order log into it and return the result."""
    store = Store(spark, new_scratch_path(spark, "staging"))
    initialise_staging(
        store, build_snapshot_staging(tables.order_snapshot(spark, data_dir))
    )
    merge_orders(store, current_orders(spark, data_dir))
    return merged_staging(store)
