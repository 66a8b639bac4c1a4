"""Tests that task retries after a partial failure, such as executor loss, do not affect results."""

import pytest
from pyspark.sql import DataFrame

from orderloom.jobs import etl, history, quarantine, summary_refresh
from orderloom.plans.feed import read_feed_lines, split_latest_and_rejected
from orderloom.plans.records import build_snapshot_staging
from orderloom.sources import tables
from orderloom.sources.csv_files import open_lines
from orderloom.sources.sinks import JsonlSink
from orderloom.sources.store import Store
from orderloom.sql_definitions import load_definition
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    assert_rows,
    configured,
    write_csv,
)


@pytest.fixture(autouse=True)
def planned_as_if_large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, failing each task's first attempt after it emits its output."""

    def yield_then_fail(batches):
        from pyspark import TaskContext

        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test: the executor is gone")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_load_tolerates_task_retries(spark, tmp_path):
    lines = [f"{i % 100},2024-01-01,Paid,Books,{i},1" for i in range(3000)]
    sink = JsonlSink(spark, str(tmp_path / "out"))
    with open_lines(
        spark, write_csv(tmp_path / "orders.csv", *lines, "fault")
    ) as lines_df:
        latest_df, rejected_df = split_latest_and_rejected(fail_first_attempt(lines_df))
        etl.publish(sink, fail_first_attempt(latest_df), {})
        assert_rows(rejected_df.select("line_no"), [(3002,)])
    latest_versions = [(str(i % 100), i) for i in range(2900, 3000)]
    assert_rows(etl.read_staging(sink).select("order_id", "qty"), latest_versions)
    assert_rows(
        etl.compare_outputs(sink).select("total_orders", "agrees"), [(100, True)]
    )


def test_quarantine_tolerates_task_retries(spark, odd_dir, tmp_path):
    quarantined_df = quarantine.quarantine_lines(
        fail_first_attempt(read_feed_lines(spark, odd_dir)), str(tmp_path)
    )
    assert_matches_sql(
        quarantined_df.drop("line"), load_definition("rejected_lines"), odd_dir
    )


def test_hot_key_slicing_tolerates_task_retries(spark, odd_dir):
    versions_df = history.build_order_versions(
        fail_first_attempt(tables.order_records(spark, odd_dir))
    )
    assert_matches_sql(versions_df, load_definition("order_history"), odd_dir)


def test_merge_tolerates_task_retries(spark, odd_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    snapshot_df = build_snapshot_staging(tables.order_snapshot(spark, odd_dir))
    summary_refresh.initialise_summary(store, fail_first_attempt(snapshot_df))
    with store.transaction() as transaction:
        summary_refresh.merge_batch(
            transaction, fail_first_attempt(tables.order_records(spark, odd_dir))
        )
    assert_matches_sql(
        summary_refresh.stored_summary(store),
        load_definition("merged_summary"),
        odd_dir,
    )
