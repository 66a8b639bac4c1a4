"""Roll back bad deliveries after they have been loaded.

The store retains every valid line alongside staging and its summary, so withdrawing a file needs
no reload. Only orders whose latest version came from that file are looked up and reverted to
their latest remaining line.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from orderloom.audits.deliveries import feed_delivery_check, resent_files
from orderloom.jobs.summary_refresh import apply_summary_deltas, reset_summary
from orderloom.operators.clean import filter_positive
from orderloom.operators.dedup import dedup_latest, prepend_key_hash
from orderloom.operators.enrich import enrich
from orderloom.operators.parse import drop_malformed, parse_lines, stamp_ingestion
from orderloom.operators.skew import LookupTable
from orderloom.plans.feed import read_feed_lines
from orderloom.schemas import LONG, ORDER, PERIOD, STAGING, TEXT, TIMESTAMP, struct_of
from orderloom.sources.scratch import materialize, new_scratch_path
from orderloom.sources.store import Store, Table

_POSITION = {"file_id": LONG, "line_no": LONG}

VALID_LINES = Table(
    "valid_lines", struct_of(ORDER, ingestion_ts=TIMESTAMP, **_POSITION), ("order_id",)
)
LATEST_LINES = Table("orders_staging", struct_of(STAGING, **_POSITION), ("order_id",))
WITHDRAWN_FILES = Table(
    "withdrawn_files", struct_of(file_id=LONG), ("file_id",), first_buckets=1
)
AFFECTED_ORDERS = Table(
    "affected_orders", struct_of(order_id=TEXT), ("order_id",), first_buckets=1
)


def load_with_lineage(store: Store, lines: DataFrame) -> None:
    """Overwrite the store with the orders parsed from `lines` and their summary."""
    valid_lines = stamp_ingestion(filter_positive(drop_malformed(parse_lines(lines))))
    with store.transaction() as transaction:
        transaction.replace(VALID_LINES, valid_lines)
        transaction.replace(
            LATEST_LINES, _get_latest_orders(transaction.read(VALID_LINES))
        )
        reset_summary(transaction, transaction.read(LATEST_LINES))
        transaction.clear(WITHDRAWN_FILES)
        transaction.clear(AFFECTED_ORDERS)


def withdraw_files(store: Store, files: DataFrame | Iterable[int]) -> None:
    """Revert staging and the summary as if `files` had never been loaded.

    `files` is an iterable of ids or a DataFrame with a `file_id` column. Both tables are updated
    atomically. Withdrawal is idempotent, and withdrawing files one at a time in any order gives
    the same result.
    """
    if not isinstance(files, DataFrame):
        files = store.spark.createDataFrame(zip(files), WITHDRAWN_FILES.schema)
    with store.transaction() as transaction:
        to_withdraw = LookupTable(files.select("file_id").distinct(), "file_id")
        transaction.upsert(WITHDRAWN_FILES, to_withdraw.rows)
        affected = materialize(
            to_withdraw.join_to(transaction.read(LATEST_LINES), "semi")
        )
        all_withdrawn = LookupTable(transaction.read(WITHDRAWN_FILES), "file_id")
        remaining = all_withdrawn.join_to(
            transaction.read(VALID_LINES, among=affected), "anti"
        )
        replacements = materialize(
            affected.select("order_id").join(
                _get_latest_orders(remaining), "order_id", "left"
            )
        )
        is_removed = isnull("file_id")
        transaction.upsert(LATEST_LINES, replacements, delete=is_removed)
        transaction.upsert(AFFECTED_ORDERS, affected)
        apply_summary_deltas(
            transaction, added=replacements.filter(~is_removed), removed=affected
        )


def _get_latest_orders(valid_lines: DataFrame) -> DataFrame:
    return enrich(
        dedup_latest(valid_lines, prepend_key_hash("order_id"), list(_POSITION))
    )


def retraction_report(store: Store) -> DataFrame:
    """Return every order ever loaded with its current row and action: kept, restored or removed."""
    snapshot = store.snapshot()
    affected = snapshot.read(AFFECTED_ORDERS).withColumn("affected", lit(True))
    action = when(isnull("file_id"), "removed").when(col("affected"), "restored")
    report_cols = [*_POSITION, "status", "category", "qty", "revenue", *PERIOD]
    orders = snapshot.read(LATEST_LINES).join(affected, "order_id", "full")
    return orders.select(
        "order_id", action.otherwise("kept").alias("action"), *report_cols
    )


def retract_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then withdraw duplicate, truncated and unlisted files."""
    store = Store(spark, new_scratch_path(spark, "staging"))
    load_with_lineage(store, read_feed_lines(spark, data_dir))
    resent = resent_files(spark, data_dir).filter("is_resend")
    failed_checks = feed_delivery_check(spark, data_dir).filter(
        "verdict IN ('short', 'unlisted')"
    )
    withdraw_files(
        store, resent.select("file_id").union(failed_checks.select("file_id"))
    )
    return retraction_report(store)
