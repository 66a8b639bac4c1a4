"""Tests for CSV line reading, JSON Lines round trips, month partitions and scratch tables."""

import gzip
import json
from types import SimpleNamespace

import pytest

from orderloom.jobs.backfill import PARTITIONED_STAGING, backfill_months, month_range
from orderloom.jobs.jsonl_load import SchemaMismatchError, load_staging_shards
from orderloom.plans import steps
from orderloom.plans.records import current_orders, get_latest_valid_records
from orderloom.schemas import STAGING
from orderloom.sources.csv_files import open_lines, read_lines
from orderloom.sources.jsonl import to_json_lines, write_jsonl
from orderloom.sources.partitioned import read_by_month, write_by_month
from orderloom.sources.scratch import materialize, get_scratch_root
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    configured,
    make_record,
    make_records_df,
    write_csv,
)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_lines_are_numbered_across_splits(spark, tmp_path, settings):
    lines = ["é" * (i % 7) * (i % 401) for i in range(400)] + ["last"]
    write_csv(tmp_path / "orders_20240101_7.csv", *lines, ending="\r\n")
    write_csv(tmp_path / "desk a" / "orders_10.csv", *lines[:50], "carriage\rreturn")
    with configured(spark, settings | {"spark.sql.files.maxPartitionBytes": 4000}):
        assert_rows(
            read_lines(spark, str(tmp_path)).drop("file_path"),
            [(7, line_no, line) for line_no, line in enumerate(lines, 2)]
            + [
                (10, line_no, line)
                for line_no, line in enumerate([*lines[:50], "carriage\rreturn"], 2)
            ],
        )


def test_first_line_is_skipped_regardless_of_content(spark, tmp_path):
    (tmp_path / "blank_header.csv").write_text("\nkept\n")
    (tmp_path / "orders_3.csv.gz").write_bytes(
        gzip.compress(b"1,2024-01-01,Paid,Books,1,1\nalso")
    )
    lines_df = read_lines(spark, str(tmp_path)).drop("file_path")
    assert_rows(lines_df, [(0, 2, "kept"), (3, 2, "also")])


def test_lines_are_read_directly_from_source_files(spark, tmp_path):
    source_path = write_csv(tmp_path / "orders.csv", "a line")
    assert any(
        path.endswith(source_path)
        for path in read_lines(spark, source_path).inputFiles()
    )


def test_read_fails_if_file_changes_between_scans(spark, tmp_path):
    with open_lines(
        spark, write_csv(tmp_path / "orders.csv", "one long line")
    ) as lines_df:
        write_csv(tmp_path / "orders.csv", "now", "more", "lines")
        with pytest.raises(Exception, match="changed while they were being read"):
            lines_df.collect()


def test_jsonl_to_table_round_trip_preserves_values(spark, odd_dir, tmp_path):
    orders_df = current_orders(spark, odd_dir).select(*STAGING.names)
    write_jsonl(orders_df, str(tmp_path / "shards"))
    load_staging_shards(spark, str(tmp_path / "shards"), str(tmp_path / "table"))
    assert_rows(
        read_by_month(spark, str(tmp_path / "table"), STAGING), orders_df.collect()
    )
    written_lines = spark.read.text(str(tmp_path / "shards")).collect()
    assert_rows(steps.to_json_lines(spark, odd_dir), written_lines)


def test_schema_mismatch_leaves_table_unchanged(spark, tmp_path):
    orders_df = get_latest_valid_records(
        make_records_df(spark, [make_record(1, "007")])
    ).select(*STAGING.names)
    table_path = str(tmp_path / "table")
    write_by_month(orders_df, table_path)
    valid_record = json.loads(to_json_lines(orders_df).first().json)
    # Synthetic data: each line is invalid in a different way.
    invalid_lines = [
        json.dumps(valid_record)[:-1],
        json.dumps([valid_record]),
        json.dumps(valid_record | {"qty": "many"}),
        json.dumps(valid_record | {"order_month": "May"}),
        json.dumps(valid_record | {"order_id": 7}),
        json.dumps(valid_record | {"status": None}),
        json.dumps(valid_record | {"note": "extra"}),
        json.dumps(
            {key: value for key, value in valid_record.items() if key != "order_year"}
        ),
    ]
    (tmp_path / "shard.json").write_text(
        "\n".join([json.dumps(valid_record), *invalid_lines])
    )
    with pytest.raises(SchemaMismatchError, match=f"^{len(invalid_lines)} lines"):
        load_staging_shards(spark, str(tmp_path / "shard.json"), table_path)
    assert_rows(read_by_month(spark, table_path, STAGING), orders_df.collect())


def test_backfill_clears_stale_partition_and_preserves_months_outside_range(
    spark, tmp_path
):
    dates = {"moved": "2024-01-05", "other": "2024-06-05", "undated": "soon"}
    initial_records = [
        make_record(i, order_id, order_date=day)
        for i, (order_id, day) in enumerate(dates.items())
    ]
    late_records = [
        make_record(7, "moved", 1, order_date="2024-02-05"),
        make_record(8, "other", 1, order_date="2024-06-05"),
    ]
    write_by_month(
        get_latest_valid_records(make_records_df(spark, initial_records)), str(tmp_path)
    )
    june_files = set(tmp_path.glob("*/order_month=6/*"))
    for _ in range(2):
        backfill_months(
            make_records_df(spark, initial_records + late_records),
            str(tmp_path),
            (2023, 12),
            (2024, 2),
        )
        staging_df = read_by_month(spark, str(tmp_path), PARTITIONED_STAGING)
        assert_rows(
            staging_df.select("order_id", "order_month", "record_id"),
            [("moved", 2, 7), ("other", 6, 1), ("undated", None, 2)],
        )
    assert june_files and set(tmp_path.glob("*/order_month=6/*")) == june_files
    with pytest.raises(ValueError):
        month_range((2024, 3), (2024, 1))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (scratch_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert scratch_file.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
