"""Tests for table maintenance jobs: file retraction, star schema loading and compaction."""

import math
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from orderloom.jobs import compaction, retraction, star_schema
from orderloom.jobs.summary_refresh import stored_summary
from orderloom.plans.feed import drop_headers
from orderloom.plans.records import enriched_records, get_latest_valid_records
from orderloom.schemas import CLEAN_RECORDS, PERIOD
from orderloom.sources.partitioned import read_by_month
from orderloom.sources.store import Store
from orderloom.sql_definitions import load_definition
from tests.support import (
    LARGE_DATA_SETTINGS,
    HEADER,
    assert_matches_sql,
    assert_rows,
    configured,
    make_feed_df,
    make_record,
    make_records_df,
)

CSV_FILES = {
    1: [HEADER, "a,,Paid,Books,1,1", "c,,Paid,Books,1,4"],
    2: [HEADER, "a,,Shipped,Books,2,1", "b,,Paid,Toys,1,nan"],
    3: [HEADER, "a,,Delivered,Games,3,1", "c,,Cancelled,Books,0,0"],
}


@pytest.mark.parametrize("withdrawals", [[[2, 3], [3]], [[2], [3]], [[3], [2, 9]]])
def test_file_retraction_is_order_independent(spark, tmp_path, withdrawals):
    store = Store(spark, str(tmp_path))
    retraction.load_with_lineage(store, drop_headers(make_feed_df(spark, CSV_FILES)))
    for file_ids in withdrawals:
        retraction.withdraw_files(store, file_ids)
    assert_rows(
        retraction.retraction_report(store).select(
            "order_id", "action", "file_id", "status"
        ),
        [
            ("a", "restored", 1, "Paid"),
            ("b", "removed", None, None),
            ("c", "kept", 1, "Paid"),
        ],
    )
    assert_rows(stored_summary(store), [("Books", None, None, 2, 2, 5.0)])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_star_schema_reconstructs_current_orders(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    surrogate_keys = [dimension.key for dimension in star_schema.DIMENSIONS]
    with configured(spark, LARGE_DATA_SETTINGS if folder == "odd_dir" else {}):
        orders_df = star_schema.orders_star_schema(spark, data_dir)
    assert_matches_sql(
        orders_df.drop(*surrogate_keys),
        load_definition("orders_with_first_loads"),
        data_dir,
    )


def test_surrogate_keys_are_stable_and_reload_writes_no_files(spark, tmp_path):
    def load_batch(load_id, *rows):
        star_schema.load_orders(
            store, get_latest_valid_records(make_records_df(spark, rows)), load_id
        )
        return {row.order_id: row for row in star_schema.read_orders(store).collect()}

    store = Store(spark, str(tmp_path))
    first = load_batch(1, make_record(1, "a", order_date="soon"))
    updates = make_record(2, "a", category="Toys"), make_record(
        3, "b", order_date=None, amount=math.nan
    )
    second = load_batch(2, *updates)
    assert (
        second["b"].category_key == first["a"].category_key != second["a"].category_key
    )
    assert second["b"].day_key == first["a"].day_key != second["a"].day_key
    assert {order_id: row[-3:] for order_id, row in second.items()} == {
        "a": (2, 2, 1),
        "b": (1, 1, 1),
    }
    files = set(tmp_path.rglob("*.parquet"))
    load_batch(3, *updates)
    assert set(tmp_path.rglob("*.parquet")) == files


@pytest.fixture
def appended(spark, tmp_path) -> list:
    """Append three batches to a month-partitioned table and return its rows.

    The table has 7 rows in January, 2 in February, 3 in March and 2 with no valid date.
    """
    batches = [
        ["2024-01-01"] * 5 + ["2024-02-01"] * 2,
        ["2024-01-02", ""] + ["2024-03-01"] * 3,
    ]
    batches.append(["2024-01-03", "soon"])
    for batch_id, days in enumerate(batches):
        rows = [
            make_record(batch_id * 10 + i, "a", order_date=day)
            for i, day in enumerate(days)
        ]
        clean_df = enriched_records(make_records_df(spark, rows)).select(
            CLEAN_RECORDS.names
        )
        clean_df.coalesce(1).write.mode("append").partitionBy(*PERIOD).parquet(
            str(tmp_path)
        )
    return read_by_month(spark, str(tmp_path), CLEAN_RECORDS).collect()


def test_compaction_skips_already_compacted_partitions(spark, tmp_path, appended):
    february_files = set(tmp_path.glob("*/order_month=2/*"))
    assert_rows(
        compaction.compact(spark, str(tmp_path), target_rows=2).drop("order_year"),
        [(1, 3, 4, True), (2, 1, 1, False), (3, 1, 2, True), (None, 2, 1, True)],
    )
    compacted_df = read_by_month(spark, str(tmp_path), CLEAN_RECORDS)
    assert_rows(compacted_df, appended)
    assert (
        compacted_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        == 2
    )
    files = set(tmp_path.rglob("*.parquet"))
    assert len(files) == 8 and set(tmp_path.glob("*/order_month=2/*")) == february_files
    assert (
        compaction.compact(spark, str(tmp_path), target_rows=2)
        .filter("rewritten")
        .isEmpty()
    )
    assert set(tmp_path.rglob("*.parquet")) == files


def test_compaction_recovers_partition_emptied_by_interrupted_run(
    spark, tmp_path, appended
):
    def clear_partition_and_fail(*_):
        for path in tmp_path.glob("*/order_month=1/*"):
            path.unlink()
        raise InterruptedError

    with pytest.raises(InterruptedError), mock.patch.object(
        compaction, "_apply", clear_partition_and_fail
    ):
        compaction.compact(spark, str(tmp_path))
    assert_rows(
        compaction.compact(spark, str(tmp_path)).select("files_after"), [(1,)] * 4
    )
    assert_rows(read_by_month(spark, str(tmp_path), CLEAN_RECORDS), appended)
