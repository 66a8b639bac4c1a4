"""Tests that CLI subcommands dispatch to their jobs with the correct arguments."""

import pytest

from orderloom.catalogue import REPORTS
from orderloom.cli import parse_report_kwargs, main
from orderloom.jobs import ingest, summary_refresh, upsert
from orderloom.schemas import SUMMARY
from orderloom.sources import tables
from orderloom.sources.jsonl import read_jsonl
from orderloom.sources.store import Store
from orderloom.sql_definitions import load_definition
from orderloom.streaming.feed import SENDER_REJECTS
from tests.support import (
    HEADER,
    assert_matches_sql,
    assert_rows,
    stopping_at_commit,
    write_csv,
)


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def inbox(tmp_path):
    # The second line is synthetic data that mimics a spreadsheet export.
    write_csv(
        tmp_path / "in" / "orders.csv", "a,2024-01-01,Paid,Books,1,5", "b;;;;2.0;€4,50"
    )
    return tmp_path / "in"


def test_load_verify_replay_and_load_shards(spark, inbox, tmp_path):
    output_dir = tmp_path / "out"
    assert run("verify", "--folder", output_dir) == 1
    assert run("load", inbox, "--folder", output_dir) == 0
    assert run("verify", "--folder", output_dir) == 0
    assert run("replay", tmp_path / "replay", "--folder", output_dir) == 0
    recovered_df = spark.read.parquet(str(tmp_path / "replay" / "recovered"))
    assert_rows(recovered_df.select("order_id", "qty", "amount"), [("b", 2, 4.5)])
    assert run("load-shards", output_dir / "orders_staging", tmp_path / "table") == 0
    assert (tmp_path / "table" / "order_year=2024" / "order_month=1").is_dir()


def test_diff_of_two_loads(spark, tmp_path):
    runs = {
        "before": [
            "same,,Paid,Books,1,nan",
            "gone,,Paid,Books,1,5",
            "moved,,Paid,Books,1,5",
        ],
        "after": [
            "same,,PAID,Books,1,nan",
            "new,,Paid,Books,1,7",
            "moved,1-2-24,Paid,Books,2,5",
        ],
    }
    for name, lines in runs.items():
        source = write_csv(tmp_path / f"{name}.csv", *lines)
        assert run("load", source, "--folder", tmp_path / name, "--resume") == 0
    staging_dirs = (tmp_path / name / "orders_staging" for name in runs)
    assert run("diff", *staging_dirs, "--output", tmp_path / "diff") == 0
    columns = [
        "order_id",
        "change",
        "changed_columns",
        "revenue_before",
        "revenue_after",
    ]
    assert_rows(
        spark.read.json(str(tmp_path / "diff")).select(columns),
        [
            ("gone", "removed", None, 5.0, None),
            ("new", "added", None, None, 7.0),
            (
                "moved",
                "changed",
                "order_date,qty,revenue,order_year,order_month",
                5.0,
                10.0,
            ),
        ],
    )


def test_show_and_unused(spark, inbox, tmp_path, capsys):
    with pytest.raises(InterruptedError), stopping_at_commit():
        run("ingest", inbox, tmp_path / "store")
    orphaned_paths = sorted(map(str, tmp_path.glob("store/[a-z]*/*")))
    assert run("ingest", inbox, tmp_path / "store") == 0
    assert run("unused", tmp_path / "store") == 0
    assert (
        orphaned_paths
        and sorted(capsys.readouterr().out.splitlines()) == orphaned_paths
    )
    assert run("show", "staging", tmp_path / "store") == 0
    assert "|2024-01-01|Paid  |Books   |" in capsys.readouterr().out


def test_ingest_and_streaming_commands(spark, inbox, odd_dir, tmp_path):
    assert run("ingest", inbox, tmp_path / "batch") == 0
    assert run("stream", "staging", inbox, tmp_path / "stream", "--max-files", 1) == 0
    for name in ("batch", "stream"):
        staged_df = Store(spark, str(tmp_path / name)).read(ingest.STAGED_LINES)
        assert_rows(staged_df.select("order_id"), [("a",)])
    assert run("repair", tmp_path / "stream") == 0
    assert Store(spark, str(tmp_path / "stream")).read(ingest.STAGED_LINES).count() == 2
    assert (
        run(
            "watch-senders",
            inbox,
            f"{odd_dir}/feed_files.parquet",
            tmp_path / "senders",
        )
        == 0
    )
    sender_rejects_df = Store(spark, str(tmp_path / "senders")).read(SENDER_REJECTS)
    assert_rows(sender_rejects_df.select("reject_rate"), [(0.5,)])


def test_withdraw_load_star_and_compact(spark, inbox, odd_dir, tmp_path, capsys):
    records_path = f"{odd_dir}/order_records.parquet"
    assert run("archive", inbox, tmp_path / "data") == 0
    assert run("load-feed", tmp_path / "data", tmp_path / "store") == 0
    assert run("withdraw", tmp_path / "store", 0) == 0
    assert run("show", "retractions", tmp_path / "store") == 0
    assert "|a       |removed|" in capsys.readouterr().out
    assert run("load-star", records_path, tmp_path / "star", 1) == 0
    assert run("backfill", records_path, tmp_path / "months", "2024-02", "2024-02") == 0
    assert run("compact", tmp_path / "months", "--target-rows", 5) == 0
    assert "|true     |" in capsys.readouterr().out


def test_merge_refresh_backfill_and_history(spark, odd_dir, tmp_path):
    records_path = f"{odd_dir}/order_records.parquet"
    snapshot_args = ("--start-from", f"{odd_dir}/order_snapshot.parquet")
    assert run("merge", records_path, tmp_path / "merged", *snapshot_args) == 0
    merged_df = upsert.merged_staging(Store(spark, str(tmp_path / "merged")))
    assert_matches_sql(merged_df, load_definition("merged_staging"), odd_dir)
    assert run("refresh", records_path, tmp_path / "refreshed", *snapshot_args) == 0
    summary_df = summary_refresh.stored_summary(
        Store(spark, str(tmp_path / "refreshed"))
    )
    assert_matches_sql(summary_df, load_definition("merged_summary"), odd_dir)
    assert run("backfill", records_path, tmp_path / "months", "2024-02", "2024-02") == 0
    assert [path.name for path in tmp_path.glob("months/*/order_month=*")] == [
        "order_month=2"
    ]
    assert run("history", records_path, tmp_path / "history") == 0
    history_df = spark.read.parquet(str(tmp_path / "history"))
    assert_matches_sql(history_df, load_definition("order_history"), odd_dir)


def test_report(spark, odd_dir, tmp_path):
    assert (
        run("report", "monthly_summary", odd_dir, "--output", tmp_path / "summary") == 0
    )
    report_df = read_jsonl(spark, str(tmp_path / "summary"), SUMMARY)
    assert_matches_sql(report_df, load_definition("monthly_summary"), odd_dir)


def test_report_applies_and_validates_parameters(spark, odd_dir, tmp_path, caplog):
    report_args = (
        "report",
        "daily_order_anomalies",
        odd_dir,
        "--output",
        tmp_path,
        "--set",
    )
    assert run(*report_args, "first=2024-02-28", "last=2024-02-29") == 0
    days_df = spark.read.json(str(tmp_path)).select("order_day")
    assert_rows(days_df, [("2024-02-28",), ("2024-02-29",)])
    assert run(*report_args, "first=2030-01-01") == 2
    assert run(*report_args, "top=3") == 2
    assert "takes first, last, not top" in caplog.text
    assert all(parse_report_kwargs(report, []) == {} for report in REPORTS.values())


def test_archived_files_can_be_audited(spark, tmp_path):
    inbox = tmp_path / "in"
    data_dir = tmp_path / "data"
    write_csv(inbox / "orders_1.csv", "a,,Paid,Books,1,5", "")
    write_csv(inbox / "orders_2.csv")
    assert run("archive", inbox, data_dir) == 0
    expected = [(1, 1, HEADER), (1, 2, "a,,Paid,Books,1,5"), (2, 1, HEADER)]
    assert_rows(tables.order_feed(spark, str(data_dir)), expected)
    assert run("report", "header_drift", data_dir) == 0

    write_csv(inbox / "other desk" / "orders_1.csv")
    assert run("archive", inbox, data_dir) == 2
    assert_rows(tables.order_feed(spark, str(data_dir)), expected)


def test_clean_splits_records_into_passed_and_dropped(spark, odd_dir, tmp_path):
    assert run("clean", f"{odd_dir}/order_records.parquet", tmp_path) == 0
    combined_df = spark.read.parquet(
        str(tmp_path / "passed"), str(tmp_path / "dropped")
    )
    record_ids_df = tables.order_records(spark, odd_dir).select("record_id").distinct()
    assert_rows(combined_df.select("record_id"), record_ids_df.collect())


def test_saved_model_scores_orders(spark, odd_dir, tmp_path):
    records_path = f"{odd_dir}/order_records.parquet"
    model_path = tmp_path / "model"
    assert run("train-risk", records_path, model_path, "2024-07-01") == 0
    assert (
        run("score-risk", records_path, model_path, "--output", tmp_path / "risks") == 0
    )
    risks = [row.risk for row in spark.read.json(str(tmp_path / "risks")).collect()]
    assert 0 < min(risks) < max(risks) < 1


def test_load_requires_destination():
    with pytest.raises(SystemExit):
        run("load", "orders.csv")


def test_output_does_not_overwrite_unrelated_files(spark, odd_dir, tmp_path, caplog):
    (tmp_path / "notes.txt").write_text("keep")
    assert run("report", "monthly_summary", odd_dir, "--output", tmp_path) == 2
    assert run("history", f"{odd_dir}/order_records.parquet", tmp_path) == 2
    assert (
        run("history", f"{odd_dir}/order_records.parquet", tmp_path / "notes.txt") == 2
    )
    assert [path.read_text() for path in tmp_path.iterdir()] == ["keep"]
    assert "notes.txt" in caplog.text


def test_missing_input_is_reported(spark, tmp_path, caplog):
    assert run("load", tmp_path / "nowhere", "--folder", tmp_path / "out") == 2
    assert "nowhere" in caplog.text
    assert not (tmp_path / "out").exists()
