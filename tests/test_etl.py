"""End-to-end tests for the full load from CSV files to the JSONL and catalog sinks."""

import json
import math
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import pytest

from orderloom.jobs import etl, gated_load
from orderloom.schemas import REJECTS, STAGING, SUMMARY
from orderloom.sources.files import Folder
from orderloom.sources.scratch import get_scratch_root
from orderloom.sources.sinks import CatalogSink, JsonlSink, RunState, Sink
from tests.support import HEADER, assert_rows, make_df, write_csv, write_parquet_rows

TWO_ORDERS = (
    "1,2024-01-01,Completed,Electronics,2,100,,False,Standard",
    "2,2024-01-02,Completed,Books,1,50,,False,Expedited",
)
TWO_ORDER_SUMMARY = [
    ("Electronics", 2024, 1, 1, 2, 200.0),
    ("Books", 2024, 1, 1, 1, 50.0),
]

# Synthetic data: each line covers an edge case or is deliberately malformed.
EDGE_CASE_LINES = (
    'A1,04-30-22,shipped,t-shirt,2,10.5,"P1,P2",TRUE,EXPEDITED',
    "A2,2022-04-01,Shipped, T-SHIRT ,1,2.675",
    "A3,03/04/2024,cancelled,books,1,50,,1,Express",
    "A4,2024-01-01,Cancelled,Books,0,0,,False,Standard",
    "A5,2024-01-01,Completed,Books,-1,10",
    "A6,2024-01-01,Completed,Books,2.0,10",
    "A7,2024-01-01,Completed,Books,1,",
    "A8,2024-01-01,Completed",
    "A9,12/31/2024,Completed,books,3,5",
    "B1,01-02-69,Completed,men's wear,1,0.125",
    "B2,2024-05-05,Pending,Books,1,10",
    "B2,2024-02-05,Completed,Books,4,10",
    "B2,2024-03-05,Cancelled,Books,0,0",
    ",2024-02-09,Completed,Books,1_0,1e1, ,true,expedited,extra",
    "",
    HEADER,
    "B3,2024-02-10,Completed,Books,1,0.004",
)
EDGE_CASE_SUMMARY = [
    ("T-Shirt", 2022, 4, 2, 3, 23.67),
    ("Books", 2024, 2, 3, 15, 140.0),
    ("Books", 2024, 4, 1, 1, 50.0),
    ("Books", None, None, 1, 3, 15.0),
    ("Men'S Wear", 1969, 1, 1, 1, 0.12),
]


def read_json_objects(folder: Path) -> list[dict]:
    shards = (path.read_text().splitlines() for path in folder.glob("part-*"))
    return [json.loads(line) for lines in shards for line in lines]


def test_jsonl_output_schema_and_values(spark, tmp_path):
    source = write_csv(
        tmp_path / "orders.csv", *TWO_ORDERS, "3,,Paid,Books,1,1", ending="\r\n"
    )
    sink = JsonlSink(spark, str(tmp_path / "out"))
    etl.run_etl(spark, source, sink, datetime(2024, 3, 10, 2, 30, 0, 7))

    staged = {
        row["order_id"]: row
        for row in read_json_objects(tmp_path / "out" / "orders_staging")
    }
    assert all(list(row) == STAGING.names for row in staged.values())
    assert list(staged["2"].values()) == [
        *("2", "2024-01-02", "Completed", "Books", 1, 50.0, "", False, "Expedited"),
        *("2024-03-10T02:30:00.000007", 50.0, False, True, 2024, 1),
    ]
    assert staged["3"]["order_year"] is None
    assert all(
        list(row) == SUMMARY.names
        for row in read_json_objects(tmp_path / "out/orders_summary")
    )
    assert_rows(
        etl.read_summary(sink), [*TWO_ORDER_SUMMARY, ("Books", None, None, 1, 1, 1.0)]
    )


def test_etl_handles_edge_case_lines(spark, tmp_path, caplog):
    started_at = datetime.now(timezone.utc).replace(tzinfo=None)
    scratch_before = Folder(spark, get_scratch_root(spark)).names()
    source = write_csv(tmp_path / "orders.csv", *EDGE_CASE_LINES)
    sink = etl.run_to_jsonl(spark, source, str(tmp_path / "out"))

    staged_df = etl.read_staging(sink)
    assert_rows(
        staged_df.select(
            "order_id", "status", "revenue", "has_promotion", "is_b2b", "is_express"
        ),
        [
            ("A1", "Shipped", 21.0, True, True, True),
            ("A2", "Shipped", 2.67, False, False, False),
            ("A3", "Cancelled", 50.0, False, False, False),
            ("A9", "Completed", 15.0, False, False, False),
            ("B1", "Completed", 0.12, False, False, False),
            ("B2", "Completed", 40.0, False, False, False),
            ("", "Completed", 100.0, False, True, True),
            ("B3", "Completed", 0.0, False, False, False),
        ],
    )
    assert_rows(etl.read_summary(sink), EDGE_CASE_SUMMARY)
    assert_rows(
        sink.read(etl.REJECTS_OUTPUT, REJECTS).select(
            "line_no", "reason", "line_prefix"
        ),
        [
            (7, "bad_qty", EDGE_CASE_LINES[5]),
            (8, "bad_amount", EDGE_CASE_LINES[6]),
            (9, "too_few_fields", EDGE_CASE_LINES[7]),
            (16, "too_few_fields", ""),
            (17, "bad_qty", HEADER[:80]),
        ],
    )
    assert "5 malformed lines" in caplog.text
    (ingestion_ts,) = {row.ingestion_ts for row in staged_df.collect()}
    assert started_at <= ingestion_ts <= datetime.now(timezone.utc).replace(tzinfo=None)
    assert Folder(spark, get_scratch_root(spark)).names() == scratch_before


def test_run_overwrites_tables(spark, tmp_path):
    assert not CatalogSink(spark).is_finished()
    sink = etl.run_to_tables(spark, write_csv(tmp_path / "first.csv", *TWO_ORDERS))
    assert_rows(spark.table("etl_dataset.orders_summary"), TWO_ORDER_SUMMARY)
    assert sink.is_finished()

    etl.run_to_tables(spark, write_csv(tmp_path / "header_only.csv"))
    assert etl.read_staging(sink).isEmpty()
    assert etl.read_summary(sink).isEmpty()


def test_run_overwrites_table_files_not_registered_in_catalog(spark, tmp_path):
    location = tmp_path / "sales 100%.db"
    write_parquet_rows(
        location / "orders_summary" / "part-0.parquet", EDGE_CASE_SUMMARY, SUMMARY
    )
    spark.sql(f"CREATE DATABASE forgetful LOCATION '{location}'")
    etl.run_to_tables(
        spark, write_csv(tmp_path / "orders.csv", *TWO_ORDERS), "forgetful"
    )
    assert_rows(spark.table("forgetful.orders_summary"), TWO_ORDER_SUMMARY)
    assert_rows(spark.read.parquet(str(location / "orders_summary")), TWO_ORDER_SUMMARY)


def test_missing_config_fails_before_any_write(spark, tmp_path):
    source = write_csv(tmp_path / "orders.csv", *TWO_ORDERS)
    with pytest.raises(ValueError, match="input location"):
        etl.run_to_tables(spark, "", "never_made")
    with pytest.raises(ValueError, match="database"):
        etl.run_to_tables(spark, source, " ")
    with pytest.raises(ValueError, match="output folder"):
        etl.run_to_jsonl(spark, source, "")
    assert not spark.catalog.databaseExists("never_made")


def simulate_interrupted_run(
    spark, tmp_path, sink_class, failing_output: str
) -> tuple[Sink, str]:
    """Load TWO_ORDERS, then interrupt a load of EDGE_CASE_LINES before writing `failing_output`."""

    class FailingSink(sink_class):
        def write(self, name, df):
            if name == failing_output:
                raise InterruptedError
            super().write(name, df)

    destination = str(tmp_path / "out") if sink_class is JsonlSink else "restarted"
    sink = sink_class(spark, destination)
    etl.run_etl(spark, write_csv(tmp_path / "first.csv", *TWO_ORDERS), sink)
    source = write_csv(tmp_path / "second.csv", *EDGE_CASE_LINES)
    with pytest.raises(InterruptedError):
        etl.run_etl(spark, source, FailingSink(spark, destination))
    assert not sink.is_finished()
    return sink, source


def assert_edge_case_run_completed(sink: Sink) -> None:
    assert sink.is_finished()
    assert_rows(
        etl.compare_outputs(sink), [(*row, row[3], True) for row in EDGE_CASE_SUMMARY]
    )


@pytest.mark.parametrize("sink_class", [JsonlSink, CatalogSink])
def test_restart_after_staging_does_not_require_input(spark, tmp_path, sink_class):
    sink, source = simulate_interrupted_run(
        spark, tmp_path, sink_class, etl.SUMMARY_OUTPUT
    )
    for row in etl.compare_outputs(sink).collect():
        assert row.total_orders != row.staged_orders and not row.agrees

    etl.restart_etl(spark, str(tmp_path / "no such input"), sink)
    assert_edge_case_run_completed(sink)
    etl.run_etl(spark, source, sink)
    assert_edge_case_run_completed(sink)


def test_restart_reads_staging_once(spark, tmp_path):
    sink, source = simulate_interrupted_run(
        spark, tmp_path, JsonlSink, etl.SUMMARY_OUTPUT
    )
    with mock.patch.object(sink, "read", wraps=sink.read) as read_spy:
        comparison_df = etl.restart_etl(spark, source, sink)
    outputs_read = [call.args[0] for call in read_spy.call_args_list]
    assert outputs_read == [etl.STAGING_OUTPUT, etl.SUMMARY_OUTPUT]
    assert not any(etl.STAGING_OUTPUT in path for path in comparison_df.inputFiles())
    assert_rows(comparison_df, [(*row, row[3], True) for row in EDGE_CASE_SUMMARY])


def test_restart_after_staging_validates_persisted_summary(spark, tmp_path):
    sink, source = simulate_interrupted_run(
        spark, tmp_path, JsonlSink, etl.SUMMARY_OUTPUT
    )
    with mock.patch.object(sink, "write"), pytest.raises(
        etl.OutputsDisagree, match="in 7 groups"
    ):
        etl.restart_etl(spark, source, sink)


@pytest.mark.parametrize(
    ("lines", "summary"),
    [
        ([], []),
        (
            # Synthetic data: undated orders, one duplicated and one with no ID or category.
            ["a,,,Toys,1,nan", "a,,,Toys,1,nan", ",,,,2,inf"],
            [("Toys", None, None, 1, 1, math.nan), ("", None, None, 1, 2, math.inf)],
        ),
    ],
)
def test_restart_reconciles_empty_and_edge_case_inputs(spark, tmp_path, lines, summary):
    source = write_csv(tmp_path / "orders.csv", *lines)
    sink = etl.run_to_jsonl(spark, source, str(tmp_path / "out"))
    sink.mark(RunState.STAGED)
    assert_rows(
        etl.restart_etl(spark, source, sink), [(*row, row[3], True) for row in summary]
    )


def test_restart_before_staging_reloads_input(spark, tmp_path):
    sink, source = simulate_interrupted_run(
        spark, tmp_path, JsonlSink, etl.STAGING_OUTPUT
    )
    etl.restart_etl(spark, source, sink)
    assert_edge_case_run_completed(sink)


def test_restart_ignores_stale_state_from_earlier_successful_run(spark, tmp_path):
    first_source = write_csv(tmp_path / "first.csv", *TWO_ORDERS)
    sink = etl.run_to_jsonl(spark, first_source, str(tmp_path / "out"))
    with pytest.raises(Exception, match="second.csv"):
        etl.run_etl(spark, str(tmp_path / "second.csv"), sink)
    etl.restart_etl(spark, write_csv(tmp_path / "second.csv", *EDGE_CASE_LINES), sink)
    assert_edge_case_run_completed(sink)


def test_unreadable_input_preserves_outputs_and_spark_conf(spark, tmp_path):
    original_conf = spark.conf.getAll
    source = write_csv(tmp_path / "in" / "orders.csv", *EDGE_CASE_LINES)
    sink = etl.run_to_jsonl(spark, source, str(tmp_path / "out"))
    (tmp_path / "in" / "orders_2.csv.gz").write_text(
        "made up for the test: not an archive"
    )
    with pytest.raises(Exception, match="orders_2.csv.gz"):
        etl.run_etl(spark, str(tmp_path / "in"), sink)
    assert_edge_case_run_completed(sink)
    assert spark.conf.getAll == original_conf


def test_compare_outputs_detects_one_cent_mismatch(spark, tmp_path):
    source = write_csv(tmp_path / "orders.csv", *TWO_ORDERS)
    sink = etl.run_to_jsonl(spark, source, str(tmp_path / "out"))
    altered_rows = [TWO_ORDER_SUMMARY[0], ("Books", 2024, 1, 1, 1, 50.01)]
    sink.write(etl.SUMMARY_OUTPUT, make_df(spark, altered_rows, SUMMARY))
    comparison_df = etl.compare_outputs(sink).select("category", "agrees")
    assert_rows(comparison_df, [("Electronics", True), ("Books", False)])


def test_restart_fails_on_output_mismatch(spark, tmp_path):
    class LossySink(JsonlSink):
        def write(self, name, df):
            super().write(name, df.limit(1) if name == etl.SUMMARY_OUTPUT else df)

    source = write_csv(tmp_path / "orders.csv", *TWO_ORDERS)
    with pytest.raises(etl.OutputsDisagree, match="in 1 groups"):
        etl.restart_etl(spark, source, LossySink(spark, str(tmp_path / "out")))


def test_units_overflow_reports_group_and_preserves_outputs(spark, tmp_path):
    source = write_csv(tmp_path / "first.csv", *EDGE_CASE_LINES)
    sink = etl.run_to_jsonl(spark, source, str(tmp_path / "out"))
    lines = [f"a,2024-03-01,Paid,Toys,{2**63 - 1},1", "b,2024-03-02,Paid,Toys,1,1"]
    with pytest.raises(Exception, match='"Toys","order_year":2024,"order_month":3'):
        etl.run_etl(spark, write_csv(tmp_path / "second.csv", *lines), sink)
    assert_edge_case_run_completed(sink)


def test_deduplication_orders_files_by_all_numbers_in_filename(spark, tmp_path):
    earlier_and_later = [
        ("orders_20240109_17.csv", "orders_20240110_1.csv"),
        ("orders-9.csv", "orders-10.csv"),
        ("2024-1-9.csv", "2024-01-10.csv"),
        ("orders_-2.csv", "orders_-1.csv"),
        ("desk 9/my orders 1.csv", "desk 1/orders2.csv"),
    ]
    for order_id, filenames in enumerate(earlier_and_later):
        for filename, status in zip(filenames, ("Paid", "Shipped")):
            write_csv(tmp_path / "in" / filename, f"{order_id},,{status},Books,1,1")
    sink = etl.run_to_jsonl(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_rows(etl.read_staging(sink).select("status"), [("Shipped",)] * 5)


def test_file_held_by_quality_gate_does_not_overwrite_orders(spark, tmp_path):
    valid_lines = [f"{order_id},2024-01-01,Paid,Books,1,1" for order_id in range(9)]
    write_csv(tmp_path / "in" / "orders_1.csv", *valid_lines, "one fault in ten")
    write_csv(
        tmp_path / "in" / "orders_2.csv",
        "0,2024-01-01,Paid,Toys,5,5",
        "one fault in two",
    )
    write_csv(tmp_path / "in" / "orders_3.csv")
    sink = JsonlSink(spark, str(tmp_path / "out"))
    gated_load.run_with_quality_gate(spark, str(tmp_path / "in"), sink)

    assert_rows(
        sink.read(gated_load.REPORT_OUTPUT, gated_load.REPORT),
        [(1, 10, 1, False, 9), (2, 2, 1, True, 0), (3, 0, 0, False, 0)],
    )
    assert_rows(etl.read_summary(sink), [("Books", 2024, 1, 9, 9, 9.0)])
    held_rows = read_json_objects(tmp_path / "out" / gated_load.HELD_OUTPUT)
    assert sorted((row["file_id"], row["line_no"]) for row in held_rows) == [
        (2, 1),
        (2, 2),
        (2, 3),
    ]
    rejected_rows = read_json_objects(tmp_path / "out" / etl.REJECTS_OUTPUT)
    assert sorted(
        (row["file_id"], row["line_no"], row["line"]) for row in rejected_rows
    ) == [
        (1, 11, "one fault in ten"),
        (2, 3, "one fault in two"),
    ]
