"""Load staged orders into a star schema whose surrogate keys are stable across loads."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.operators.enrich import add_order_day
from orderloom.operators.skew import LookupTable
from orderloom.plans.records import get_latest_valid_records
from orderloom.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, TEXT, struct_of
from orderloom.sources import tables
from orderloom.sources.scratch import materialize, new_scratch_path
from orderloom.sources.store import Store, Table, Transaction


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member per distinct combination of `values`.

    Each member has a surrogate key and the id of the load that inserted it.
    """

    name: str
    values: StructType

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def first_load(self) -> str:
        return f"{self.name}_load"

    @property
    def table(self) -> Table:
        schema = struct_of(self.values, **{self.key: LONG, self.first_load: INT})
        return Table(
            f"dim_{self.name}", schema, tuple(self.values.names), first_buckets=1
        )

    def member(self) -> Column:
        """Return the attribute columns as a struct, for use as a null-safe join key."""
        return struct(*self.values.names).alias("member")


_FLAGS = dict.fromkeys(("is_b2b", "has_promotion", "is_express"), BOOLEAN)
DIMENSIONS = (
    Dimension("category", struct_of(category=TEXT)),
    Dimension("day", struct_of(order_day=DATE)),
    Dimension("profile", struct_of(status=TEXT, ship_service_level=TEXT, **_FLAGS)),
)
_KEYS = {dimension.key: LONG for dimension in DIMENSIONS}
FACTS = Table(
    "fact_orders",
    struct_of(order_id=TEXT, **_KEYS, qty=LONG, amount=DOUBLE, revenue=DOUBLE),
    ("order_id",),
)


def load_orders(store: Store, orders: DataFrame, load_id: int) -> None:
    """Load staging rows (one per order) into the star schema, updating all four tables atomically.

    Dimension members are append-only and tagged with `load_id`. Unchanged facts are not rewritten,
    so repeating a load is a no-op.
    """
    with store.transaction() as transaction:
        staged = facts = materialize(add_order_day(orders))
        for dimension in DIMENSIONS:
            _add_dimension_members(transaction, dimension, staged, load_id)
            keys = transaction.read(dimension.table).select(
                dimension.member(), dimension.key
            )
            facts = LookupTable(keys, "member").join_to(
                facts.select("*", dimension.member())
            )
            facts = facts.drop("member")
        existing = transaction.read(FACTS, among=staged)
        transaction.upsert(
            FACTS, materialize(facts.select(FACTS.schema.names).subtract(existing))
        )


def _add_dimension_members(
    transaction: Transaction, dimension: Dimension, orders: DataFrame, load_id: int
) -> None:
    existing = transaction.read(dimension.table)
    attribute_cols = dimension.values.names
    # Materialize first so that the generated keys are deterministic across task retries.
    new_members = materialize(
        orders.select(attribute_cols)
        .distinct()
        .subtract(existing.select(attribute_cols))
    )
    max_key = existing.agg(zeroifnull(F.max(dimension.key))).first()[0]
    surrogate_key = monotonically_increasing_id() + (max_key + 1)
    members = new_members.withColumns(
        {dimension.key: surrogate_key, dimension.first_load: lit(load_id)}
    )
    transaction.upsert(dimension.table, members)


def read_orders(store: Store) -> DataFrame:
    """Return the facts joined with their dimension attributes and each member's first load id."""
    snapshot = store.snapshot()
    orders = snapshot.read(FACTS)
    for dimension in DIMENSIONS:
        orders = LookupTable(snapshot.read(dimension.table), dimension.key).join_to(
            orders
        )
    attribute_cols = (
        name for dimension in DIMENSIONS for name in dimension.values.names
    )
    load_cols = (dimension.first_load for dimension in DIMENSIONS)
    return orders.select(*FACTS.schema.names, *attribute_cols, *load_cols)


def orders_star_schema(
    spark: SparkSession,
    data_dir: str,
    first_load_until: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Load orders ingested before `first_load_until`, then all current ones, and read them back."""
    store = Store(spark, new_scratch_path(spark, "star"))
    order_log = tables.order_records(spark, data_dir)
    initial_records = order_log.filter(
        col("ingestion_ts") < timestamp_ntz_literal(first_load_until)
    )
    for load_id, records in enumerate((initial_records, order_log), 1):
        load_orders(store, get_latest_valid_records(records), load_id)
    return read_orders(store)
