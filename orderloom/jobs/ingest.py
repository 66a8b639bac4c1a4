"""Incremental ingestion: each run loads only the CSV files that have not been loaded yet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from orderloom.jobs.quarantine import repair_and_parse
from orderloom.jobs.upsert import compare_with_stored
from orderloom.operators.parse import drop_malformed
from orderloom.plans.feed import (
    line_sort_keys,
    split_latest_and_rejected,
    get_latest_valid_rows,
)
from orderloom.schemas import INT, LONG, REJECTS, STAGING, TEXT, struct_of
from orderloom.settings import session_defaults
from orderloom.sources.csv_files import (
    list_files,
    uri_to_literal_path,
    open_lines,
    scan_settings,
)
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.store import Store, Table, Transaction

STAGED_LINES = Table(
    "orders_staging",
    struct_of(STAGING, file_id=LONG, file_path=TEXT, line_no=LONG, first_run=INT),
    ("order_id",),
)
QUARANTINE = Table("orders_rejects", REJECTS, ("file_path", "line_no"), first_buckets=1)
LOADED_FILES = Table(
    "loaded_files",
    struct_of(file_id=LONG, file_path=TEXT, run=INT),
    ("file_path",),
    first_buckets=1,
)

_FINISHED_RUN = "finished_run"


def load_lines(transaction: Transaction, lines: DataFrame, run: int) -> None:
    """Quarantine the malformed lines and upsert the valid ones into staging.

    A stored order is replaced only by a line with a later position, so late-arriving files never
    overwrite newer data and reloading the same lines is idempotent. `first_run` records the `run`
    that first inserted the order.
    """
    latest_orders, rejects = split_latest_and_rejected(lines)
    _upsert_latest_orders(transaction, latest_orders, run)
    transaction.upsert(QUARANTINE, rejects)


def _upsert_latest_orders(
    transaction: Transaction, orders: DataFrame, run: int | None
) -> None:
    compared = compare_with_stored(
        transaction, STAGED_LINES, orders, line_sort_keys(orders), keep=["first_run"]
    )
    first_run = when(isnull("former"), run).otherwise(col("former.first_run"))
    upserts = (
        compared.filter("is_newer").withColumn("first_run", first_run).drop("former")
    )
    if not transaction.is_empty(STAGED_LINES):
        upserts = materialize(upserts)
    transaction.upsert(STAGED_LINES, upserts)


def ingest_new_files(
    store: Store, input_dir: str, run: int | None = None, files_per_commit: int = 50_000
) -> int:
    """Load the unprocessed files under `input_dir` and return how many were loaded.

    A file's orders are committed atomically with its entry in `loaded_files`, so an interrupted run
    is safe to restart. `run` is the run number; it defaults to one more than the last completed run
    that loaded files. Large backlogs are committed in batches of `files_per_commit` files.
    """
    snapshot = store.snapshot()
    if run is None:
        run = snapshot.notes.get(_FINISHED_RUN, 0) + 1
    with scratch_scope(), session_defaults(store.spark, scan_settings(store.spark)):
        unprocessed = list_files(store.spark, input_dir).join(
            snapshot.read(LOADED_FILES), "file_path", "anti"
        )
        new_files = materialize(unprocessed.withColumn("run", lit(run)))
        pending, file_count, is_last = new_files, 0, False
        # Fetch one extra file to detect whether another batch follows.
        while not is_last and (
            next_files := pending.orderBy("file_path").take(files_per_commit + 1)
        ):
            is_last = len(next_files) <= files_per_commit
            uris = [row.file_path for row in next_files[:files_per_commit]]
            paths, last_path = [uri_to_literal_path(uri) for uri in uris], uris[-1]
            with store.transaction() as transaction, open_lines(
                store.spark, paths
            ) as lines:
                load_lines(transaction, lines, run)
                transaction.upsert(
                    LOADED_FILES, pending.filter(col("file_path") <= last_path)
                )
                if is_last:
                    transaction.notes[_FINISHED_RUN] = run
            pending = new_files.filter(col("file_path") > last_path)
            file_count += len(uris)
    return file_count


def load_repaired_rejects(store: Store) -> int:
    """Move repairable lines from quarantine into staging and return how many were repaired.

    Repaired lines are deduplicated by their original position, so they never overwrite newer data.
    Orders first inserted from a repaired line have a null `first_run`.
    """
    with store.transaction() as transaction:
        repaired = materialize(
            drop_malformed(repair_and_parse(transaction.read(QUARANTINE)))
        )
        _upsert_latest_orders(
            transaction, materialize(get_latest_valid_rows(repaired)), run=None
        )
        transaction.upsert(QUARANTINE, repaired, delete=lit(True))
        return repaired.count()
