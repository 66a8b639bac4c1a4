"""Tests for stream/batch parity across micro-batch boundaries, late data, restarts and replays."""

import os
import shutil
from collections import defaultdict
from datetime import datetime, timedelta
from math import isfinite
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.jobs.ingest import QUARANTINE, STAGED_LINES
from orderloom.jobs.summary_refresh import stored_summary
from orderloom.plans.records import enrich_orders
from orderloom.schemas import FEED_FILES, ORDER_RECORDS, STAGING
from orderloom.sources import tables
from orderloom.sources.store import Store
from orderloom.sql_definitions import load_definition
from orderloom.streaming import alerts, bursts, feed, records
from orderloom.streaming.runner import Pace
from tests import odd_tables
from tests.support import (
    START_TS,
    assert_matches_sql,
    assert_rows,
    configured,
    make_df,
    parquet_writes,
    make_record,
    stopping_at_commit,
    write_csv,
    write_parquet_rows,
)

ONE_FILE_PER_TRIGGER = Pace(max_files=1)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def timestamp_at_hour(hour: float) -> datetime:
    return START_TS + timedelta(hours=hour)


def run_with_failures(start) -> None:
    """Fail once just before a commit and once just after one, then run the stream to completion."""
    for committed in (False, True):
        with pytest.raises(StreamingQueryException), stopping_at_commit(
            committed=committed
        ):
            start().awaitTermination()
    start().awaitTermination()


def stream_log_with_restart(
    spark, data_dir, tmp_path, start, resume=run_with_failures
) -> Store:
    """Stream a third of the log, then restart with the rest in files with years-old mtimes."""
    log_rows = tables.order_records(spark, data_dir).collect()
    input_dir = tmp_path / "inbox"
    target_dir = str(tmp_path / "target")
    write_parquet_rows(input_dir / "0.parquet", log_rows[::3], ORDER_RECORDS)
    start(spark, str(input_dir), target_dir).awaitTermination()
    for part in (1, 2):
        write_parquet_rows(
            input_dir / f"{part}.parquet", log_rows[part::3], ORDER_RECORDS
        )
        os.utime(input_dir / f"{part}.parquet", (1e9, 1e9))
    resume(lambda: start(spark, str(input_dir), target_dir, ONE_FILE_PER_TRIGGER))
    return Store(spark, target_dir)


def stream_rows(spark, tmp_path, start, *rows) -> Store:
    write_parquet_rows(
        tmp_path / "inbox" / f"{rows[0]['record_id']}.parquet", rows, ORDER_RECORDS
    )
    start(spark, str(tmp_path / "inbox"), str(tmp_path / "target")).awaitTermination()
    return Store(spark, str(tmp_path / "target"))


def test_clean_records_match_batch_result(spark, odd_dir, tmp_path):
    def resume(start):
        start().awaitTermination()

    store = stream_log_with_restart(
        spark, odd_dir, tmp_path, records.start_clean_records, resume
    )
    valid_records_sql = load_definition("valid_records")
    assert_matches_sql(
        records.read_clean_records(spark, store.path), valid_records_sql, odd_dir
    )


def test_monthly_summary_matches_batch_result(spark, odd_dir, tmp_path):
    store = stream_log_with_restart(
        spark, odd_dir, tmp_path, records.start_monthly_summary
    )
    assert_matches_sql(
        stored_summary(store), load_definition("monthly_summary"), odd_dir
    )


def test_resume_fails_with_missing_or_mismatched_checkpoint(spark, tmp_path):
    start = records.start_monthly_summary
    input_dir = str(tmp_path / "inbox")
    stream_rows(spark, tmp_path, start, make_record(1, "a"))
    copy_dir = tmp_path / "copy"
    shutil.copytree(
        tmp_path / "target", copy_dir, ignore=shutil.ignore_patterns("_checkpoint")
    )
    stream_rows(spark, tmp_path, start, make_record(2, "b"))
    with pytest.raises(ValueError, match="lacks the _checkpoint"):
        start(spark, input_dir, str(copy_dir))

    shutil.copytree(tmp_path / "target" / "_checkpoint", copy_dir / "_checkpoint")
    write_parquet_rows(
        tmp_path / "inbox" / "3.parquet", [make_record(3, "c")], ORDER_RECORDS
    )
    with pytest.raises(
        StreamingQueryException, match="at batch 0, its checkpoint at 2"
    ):
        start(spark, input_dir, str(copy_dir)).awaitTermination()


def test_intake_windows_match_batch_result(spark, odd_dir, tmp_path):
    windows = defaultdict(list)
    for row in enrich_orders(spark, odd_dir).collect():
        hour_start = row.ingestion_ts.replace(minute=0, second=0, microsecond=0)
        for hours_back in range(hour_start.hour % 6, 24, 6):
            windows[hour_start - timedelta(hours=hours_back)].append(row)
    expected = []
    for window_start, rows in windows.items():
        valid_rows = [
            row for row in rows if not ((row.qty or 0) <= 0 or (row.amount or 0) <= 0)
        ]
        revenue_cents = sum(
            round(row.revenue * 100) for row in valid_rows if isfinite(row.revenue)
        )
        cancelled_count = sum(row.status == "Cancelled" for row in rows)
        window_end = window_start + timedelta(hours=24)
        expected.append(
            (
                window_start,
                window_end,
                len(rows),
                len(valid_rows),
                cancelled_count,
                revenue_cents / 100,
            )
        )

    store = stream_log_with_restart(
        spark, odd_dir, tmp_path, records.start_intake_windows
    )
    assert_rows(store.read(records.INTAKE_WINDOWS), expected)


def test_bursts_match_batch_result(spark, odd_dir, tmp_path):
    spans = []
    for order_id, ingestion_ts in sorted(
        enrich_orders(spark, odd_dir).select("order_id", "ingestion_ts").collect()
    ):
        if (
            spans
            and spans[-1][0] == order_id
            and ingestion_ts - spans[-1][2] <= timedelta(hours=1)
        ):
            spans[-1][2:] = ingestion_ts, spans[-1][3] + 1
        else:
            spans.append([order_id, ingestion_ts, ingestion_ts, 1])

    store = stream_log_with_restart(spark, odd_dir, tmp_path, bursts.start_order_bursts)
    assert_rows(bursts.stored_bursts(store), [span for span in spans if span[3] >= 3])


def test_late_record_merges_two_bursts(spark, tmp_path):
    rows = [make_record(i, "a", hour) for i, hour in enumerate([0, 0, 1, 3, 3.5, 4.5])]
    store = stream_rows(spark, tmp_path, bursts.start_order_bursts, *rows)
    assert_rows(
        bursts.stored_bursts(store),
        [
            ("a", timestamp_at_hour(0), timestamp_at_hour(1), 3),
            ("a", timestamp_at_hour(3), timestamp_at_hour(4.5), 3),
        ],
    )
    stream_rows(
        spark, tmp_path, bursts.start_order_bursts, make_record(9, " a", 2), rows[0]
    )
    assert_rows(
        bursts.stored_bursts(store),
        [("a", timestamp_at_hour(0), timestamp_at_hour(4.5), 7)],
    )


def test_nested_and_tied_spans_are_merged_with_one_sort(spark, capsys):
    def make_spans(*rows):
        return [
            (
                order_id,
                timestamp_at_hour(start_hour),
                timestamp_at_hour(end_hour),
                count,
            )
            for order_id, start_hour, end_hour, count in rows
        ]

    nested = [
        ("a", 0, 5, 6),
        ("a", 0, 0, 1),
        ("a", 1, 1, 1),
        ("a", 4, 4, 1),
        ("a", 6, 6, 1),
    ]
    disjoint = [("a", 7.001, 8, 2), ("a", 10, 10, 1), ("b", 0, 0, 1)]
    duplicates = [(None, 3, 3, 1)] * 2
    spans_df = make_df(
        spark, make_spans(*nested, *disjoint, *duplicates), bursts.ACTIVITY_SPANS.schema
    )
    merged_df = bursts.merge_spans(spans_df, timedelta(hours=1))
    merged_df.explain()
    plan = capsys.readouterr().out
    assert_rows(merged_df, make_spans(("a", 0, 6, 10), *disjoint, (None, 3, 3, 2)))
    assert (plan.count("Exchange"), plan.count("Sort"), plan.count("Aggregate")) == (
        1,
        1,
        0,
    )


def test_merged_spans_are_written_directly_to_store(spark, tmp_path):
    with parquet_writes() as first_batch_writes:
        stream_rows(
            spark,
            tmp_path,
            bursts.start_order_bursts,
            make_record(1, "a"),
            make_record(2, "a", 1),
        )
    with parquet_writes() as second_batch_writes:
        store = stream_rows(
            spark, tmp_path, bursts.start_order_bursts, make_record(3, "a", 2)
        )
    assert (len(first_batch_writes), len(second_batch_writes)) == (1, 2)
    assert_rows(
        bursts.stored_bursts(store),
        [("a", timestamp_at_hour(0), timestamp_at_hour(2), 3)],
    )


def test_spans_handle_null_ids_duplicates_and_no_op_batches(spark, tmp_path):
    def stream_and_read_spans(*rows):
        store = stream_rows(spark, tmp_path, bursts.start_order_bursts, *rows)
        return store.read(bursts.ACTIVITY_SPANS)

    assert_rows(stream_and_read_spans(make_record(1, "a", ingestion_ts=None)), [])
    null_id_record = make_record(2, None)
    valid_record = make_record(3, "a")
    unchanged_span = ("a", timestamp_at_hour(0), timestamp_at_hour(0), 1)
    assert_rows(
        stream_and_read_spans(null_id_record, null_id_record, valid_record),
        [("", timestamp_at_hour(0), timestamp_at_hour(0), 1), unchanged_span],
    )
    assert_rows(
        stream_and_read_spans(valid_record),
        [("", timestamp_at_hour(0), timestamp_at_hour(0), 1), unchanged_span],
    )
    later_records = [
        make_record(4, " ", 1),
        make_record(5, "", 3),
        make_record(6, "a", ingestion_ts=None),
    ]
    assert_rows(
        stream_and_read_spans(*later_records),
        [
            ("", timestamp_at_hour(0), timestamp_at_hour(1), 2),
            ("", timestamp_at_hour(3), timestamp_at_hour(3), 1),
            unchanged_span,
        ],
    )


def test_running_stream_ingests_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target_dir = str(tmp_path / "target")
    input_dir.mkdir()
    query = bursts.start_order_bursts(
        spark, str(input_dir), target_dir, Pace(every="100 milliseconds")
    )
    try:
        for hour in range(3):
            # Simulate a retry loop that produces far more duplicates than fit in one Arrow batch.
            write_parquet_rows(
                tmp_path / "draft",
                [make_record(hour, "a", hour)] * 25_000,
                ORDER_RECORDS,
            )
            (tmp_path / "draft").rename(input_dir / f"{hour}.parquet")
            query.processAllAvailable()
        # The previous call may have returned based on a listing taken before the file arrived.
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        bursts.stored_bursts(Store(spark, target_dir)),
        [("a", timestamp_at_hour(0), timestamp_at_hour(2), 3)],
    )


def test_alerts_match_batch_result(spark, odd_dir, tmp_path):
    log_rows = sorted(
        enrich_orders(spark, odd_dir).collect(), key=lambda row: row.ingestion_ts
    )
    first_paid_at, first_resolved_at = {}, {}
    for row in log_rows:
        if row.status == "Paid":
            first_paid_at.setdefault(row.order_id, row.ingestion_ts)
        elif row.status in ("Shipped", "Delivered", "Cancelled"):
            first_resolved_at.setdefault(row.order_id, row.ingestion_ts)
    expected = [
        (order_id, paid_ts, first_resolved_at.get(order_id))
        for order_id, paid_ts in first_paid_at.items()
        if paid_ts + timedelta(hours=72)
        < first_resolved_at.get(order_id, log_rows[-1].ingestion_ts)
    ]

    store = stream_log_with_restart(
        spark, odd_dir, tmp_path, alerts.start_unshipped_alerts
    )
    assert_rows(store.read(alerts.UNSHIPPED_ALERTS), expected)


def test_alert_fires_on_event_time_and_is_retracted_by_late_record(spark, tmp_path):
    def stream_and_read_alerts(*rows):
        store = stream_rows(spark, tmp_path, alerts.start_unshipped_alerts, *rows)
        return store.read(alerts.UNSHIPPED_ALERTS)

    assert_rows(
        stream_and_read_alerts(
            make_record(1, "a"), make_record(2, "b", 72, status="Pending")
        ),
        [],
    )
    assert_rows(
        stream_and_read_alerts(make_record(3, "b", 72.001, status="Pending")),
        [("a", timestamp_at_hour(0), None)],
    )
    assert_rows(
        stream_and_read_alerts(make_record(4, "a", 72, status="shipped", qty=0)), []
    )


def test_feed_to_staging_matches_batch_result(spark, tmp_path):
    data_dir = odd_tables.write(tmp_path / "tables", gaps=False)
    lines_by_file = defaultdict(list)
    for row in sorted(tables.order_feed(spark, data_dir).collect()):
        lines_by_file[row.file_id].append(row.line + "\n")
    input_dir = tmp_path / "inbox"
    target_dir = str(tmp_path / "target")
    input_dir.mkdir()
    for age, file_id in enumerate(
        Random(0).sample(list(lines_by_file), len(lines_by_file))
    ):
        (input_dir / f"orders_{file_id}.csv").write_bytes(
            "".join(lines_by_file[file_id]).encode()
        )
        os.utime(input_dir / f"orders_{file_id}.csv", (1e9 - age, 1e9 - age))
    trigger = Pace(max_files=7)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        run_with_failures(
            lambda: feed.start_feed_to_staging(
                spark, str(input_dir), target_dir, trigger
            )
        )

    staged_df = (
        Store(spark, target_dir)
        .read(STAGED_LINES)
        .select(*STAGING.names)
        .drop("ingestion_ts")
    )
    assert_matches_sql(staged_df, load_definition("staged_feed"), data_dir)
    rejected_df = Store(spark, target_dir).read(QUARANTINE).drop("file_path", "line")
    assert_matches_sql(rejected_df, load_definition("rejected_lines"), data_dir)


def test_rejects_are_aggregated_by_sender(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target_dir = str(tmp_path / "target")
    feed_files_df = make_df(
        spark,
        [
            (file_id, "path", "north", timestamp_at_hour(file_id), None)
            for file_id in (1, 2, 30)
        ],
        FEED_FILES,
    )
    write_csv(input_dir / "orders_1.csv", "a,,,,1,nan", "a,,,,0,1", "fault")
    write_csv(input_dir / "orders_2.csv", "a,,,,1,1")
    write_csv(input_dir / "orders_4.csv", "a,,,,-1,fault")
    write_csv(input_dir / "orders_30.csv")
    run_with_failures(
        lambda: feed.start_sender_rejects(
            spark, str(input_dir), feed_files_df, target_dir, ONE_FILE_PER_TRIGGER
        )
    )
    assert_rows(
        Store(spark, target_dir).read(feed.SENDER_REJECTS),
        [("north", START_TS.date(), 4, 1, 1, 0.25), (None, None, 1, 1, 0, 1.0)],
    )
