"""Tests that incremental jobs produce the same result after reruns and interruptions."""

import math
from datetime import timedelta

import pytest

from orderloom.jobs import history, ingest, summary_refresh, upsert
from orderloom.plans.records import get_latest_valid_records
from orderloom.sources.store import Store
from tests.support import (
    START_TS,
    assert_rows,
    parquet_writes,
    make_record,
    make_records_df,
    stopping_at_commit,
    write_csv,
)


def test_ingest_loads_files_once_and_keeps_latest_records(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store = Store(spark, str(tmp_path / "store"))
    write_csv(inbox / "orders_10.csv", "a,2024-01-01,Shipped,Books,1,1", "fault")
    assert ingest.ingest_new_files(store, str(inbox)) == 1
    assert ingest.ingest_new_files(store, str(inbox)) == 0

    write_csv(
        inbox / "50% [late]+ é" / "orders_9.csv",
        "a,,Paid,Books,1,1",
        "b,,Paid,Books,1,1",
    )
    write_csv(
        inbox / "orders_11.csv", "b,,Delivered,Books,1,1", "a,,Cancelled,Books,0,0"
    )
    with pytest.raises(InterruptedError), stopping_at_commit(after=1):
        ingest.ingest_new_files(store, str(inbox), files_per_commit=1)
    assert ingest.ingest_new_files(store, str(inbox)) == 1

    staged_df = store.read(ingest.STAGED_LINES)
    assert_rows(
        staged_df.select("order_id", "status", "file_id", "line_no", "first_run"),
        [("a", "Shipped", 10, 2, 1), ("b", "Delivered", 11, 2, 2)],
    )
    loaded_files_df = store.read(ingest.LOADED_FILES).select("file_id", "run")
    assert_rows(loaded_files_df, [(10, 1), (9, 2), (11, 2)])
    assert_rows(
        store.read(ingest.QUARANTINE).select("file_id", "line"), [(10, "fault")]
    )


def test_initial_load_writes_orders_once_and_skips_file_ranking(
    spark, tmp_path, capsys
):
    write_csv(tmp_path / "inbox" / "orders_1.csv", "a,,,,1,1", "fault")
    with parquet_writes() as written_dfs:
        ingest.ingest_new_files(
            Store(spark, str(tmp_path / "store")), str(tmp_path / "inbox")
        )
    assert sum("first_run" in df.columns for df in written_dfs) == 1
    for df in written_dfs:
        df.explain()
    assert "TakeOrdered" not in capsys.readouterr().out


@pytest.mark.parametrize("files_per_commit", [1, 3])
def test_ingest_loads_full_backlog_of_edge_case_files(
    spark, tmp_path, files_per_commit
):
    inbox = tmp_path / "inbox"
    store = Store(spark, str(tmp_path / "store"))
    # Synthetic files: no data lines, only malformed lines, and duplicate or missing-ID orders.
    contents = [
        [],
        ["fault", "", "fault"],
        [",,,,1,1", *["a,,,,2,1"] * 2],
        [" ,,,,3,1"],
    ]
    for file_id, lines in enumerate(contents, 1):
        write_csv(inbox / f"orders_{file_id}.csv", *lines)
    original_conf = spark.conf.getAll
    assert (
        ingest.ingest_new_files(store, str(inbox), files_per_commit=files_per_commit)
        == 4
    )

    staged_df = store.read(ingest.STAGED_LINES).select(
        "order_id", "qty", "file_id", "line_no"
    )
    assert_rows(staged_df, [("", 3, 4, 2), ("a", 2, 3, 4)])
    rejects_df = store.read(ingest.QUARANTINE).select("line_no", "line")
    assert_rows(rejects_df, [(2, "fault"), (3, ""), (4, "fault")])
    loaded_files_df = store.read(ingest.LOADED_FILES).select("file_id", "run")
    assert_rows(loaded_files_df, [(1, 1), (2, 1), (3, 1), (4, 1)])
    assert spark.conf.getAll == original_conf


def test_repaired_lines_leave_quarantine_without_overwriting_newer_records(
    spark, tmp_path
):
    # Synthetic data: typical spreadsheet export errors, plus one unrecoverable line.
    lines = [
        "a,,,,1,1",
        "a,,,,2.0,1",
        "b;;;;3;1",
        "b,,,,4,1",
        'c,,,,5,"€1,5"',
        "d,,,,0.0,1",
        "e",
    ]
    write_csv(tmp_path / "inbox" / "orders_1.csv", *lines)
    store = Store(spark, str(tmp_path / "store"))
    ingest.ingest_new_files(store, str(tmp_path / "inbox"))
    for expected_count in (4, 0):
        assert ingest.load_repaired_rejects(store) == expected_count
        staged_df = store.read(ingest.STAGED_LINES).select(
            "order_id", "revenue", "first_run"
        )
        assert_rows(staged_df, [("a", 2.0, 1), ("b", 4.0, 1), ("c", 7.5, None)])
        assert_rows(store.read(ingest.QUARANTINE).select("line"), [("e",)])


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    def make_orders(hours: dict[str, int], qty: int):
        rows = [
            make_record(n, order_id, hour, qty=qty)
            for n, (order_id, hour) in enumerate(hours.items())
        ]
        return get_latest_valid_records(make_records_df(spark, rows))

    def assert_staged(**expected):
        staged_df = upsert.merged_staging(store).select("order_id", "qty", "action")
        assert_rows(
            staged_df, [(order_id, *values) for order_id, values in expected.items()]
        )

    store = Store(spark, str(tmp_path))
    upsert.initialise_staging(store, make_orders({"a": 1, "b": 1, "c": 1}, qty=1))
    incoming_df = make_orders({"a": 2, "b": 1, "d": 0}, qty=2)
    with pytest.raises(InterruptedError), stopping_at_commit():
        upsert.merge_orders(store, incoming_df)
    assert_staged(a=(1, "untouched"), b=(1, "untouched"), c=(1, "untouched"))
    upsert.merge_orders(store, incoming_df)
    assert_staged(
        a=(2, "updated"), b=(1, "stale"), c=(1, "untouched"), d=(2, "inserted")
    )
    upsert.merge_orders(store, incoming_df)
    assert_staged(a=(2, "stale"), b=(1, "stale"), c=(1, "untouched"), d=(2, "stale"))


def test_group_key_change_removes_revenue_from_previous_group(spark, tmp_path):
    def merge(*rows):
        with store.transaction() as transaction:
            summary_refresh.merge_batch(transaction, make_records_df(spark, rows))

    store = Store(spark, str(tmp_path))
    merge(
        make_record(1, "stays", amount=0.1),
        make_record(2, "nan", amount=math.nan),
        make_record(3, "huge", amount=1e300),
        make_record(4, "alone", category="Toys", amount=math.inf),
    )
    assert_rows(
        summary_refresh.stored_summary(store),
        [("Books", 2024, 1, 3, 3, math.nan), ("Toys", 2024, 1, 1, 1, math.inf)],
    )
    updated_ids = ["nan", "huge", "alone"]
    updates = [
        make_record(n, order_id, 1, order_date="")
        for n, order_id in enumerate(updated_ids, 5)
    ]
    for _ in range(2):
        merge(*updates)
        assert_rows(
            summary_refresh.stored_summary(store),
            [("Books", 2024, 1, 1, 1, 0.1), ("Books", None, None, 3, 3, 30.0)],
        )


def test_job_cannot_modify_store_owned_by_another_job(spark, tmp_path):
    def merge(store, hour):
        upsert.merge_orders(
            store,
            get_latest_valid_records(
                make_records_df(spark, [make_record(hour, "a", hour)])
            ),
        )

    def refresh(store, hour):
        with store.transaction() as transaction:
            records_df = make_records_df(spark, [make_record(hour, "a", hour)])
            summary_refresh.merge_batch(transaction, records_df)

    for owner_job, other_job in ((merge, refresh), (refresh, merge)):
        store = Store(spark, str(tmp_path / owner_job.__name__))
        owner_job(store, 0)
        with pytest.raises(ValueError, match="belongs to another job"):
            other_job(store, 1)
        assert_rows(
            store.read(upsert.STAGED_ORDERS).select("ingestion_ts"), [(START_TS,)]
        )


def test_filename_date_takes_precedence_over_sequence_number(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store = Store(spark, str(tmp_path / "store"))
    for name, status in {
        "orders_20240110_1": "Shipped",
        "orders_20240109_17": "Paid",
    }.items():
        write_csv(inbox / f"{name}.csv", f"a,,{status},Books,1,1")
        ingest.ingest_new_files(store, str(inbox))
    assert_rows(store.read(ingest.STAGED_LINES).select("status"), [("Shipped",)])


def test_history_supports_point_in_time_queries(spark):
    rows = [
        make_record(1, "a"),
        make_record(2, "a", 2, status="Shipped"),
        make_record(3, "b", 3),
    ]
    versions_df = history.build_order_versions(make_records_df(spark, rows))
    for hour, expected in {1: [("a", "Paid")], 2: [("a", "Shipped")]}.items():
        snapshot_df = history.as_of(versions_df, START_TS + timedelta(hours=hour))
        assert_rows(snapshot_df.select("order_id", "status"), expected)
