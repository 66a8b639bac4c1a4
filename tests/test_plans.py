"""Regression tests for physical plan properties that affect performance, not correctness."""

import re

import pytest

from orderloom.audits import changes, lines, orders
from orderloom.plans import feed, records
from orderloom.reports import restatements, revenue, trends
from orderloom.sources.csv_files import open_lines
from tests.support import configured, write_csv

# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with configured(spark, settings):
        yield explain


def test_summary_uses_column_pruning_pushdown_and_partial_aggregation(
    spark, odd_dir, plan_of
):
    plan = plan_of(records.monthly_summary(spark, odd_dir))
    assert plan.count("Exchange") == 2
    assert "GreaterThan(qty,0)" in plan
    assert "promotion_ids" not in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    ("query", "scans", "exchanges"),
    [
        (records.dedup_latest, 1, 2),
        (changes.staging_changes, 2, 2),
        (orders.duplicate_order_conflicts, 1, 4),
    ],
)
def test_no_extra_shuffle_after_deduplication(
    spark, odd_dir, plan_of, query, scans, exchanges
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(query(spark, odd_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, exchanges)


def test_files_are_staged_with_one_parse_and_one_shuffle(spark, tmp_path, plan_of):
    with open_lines(spark, write_csv(tmp_path / "orders.csv")) as lines_df:
        plan = plan_of(feed.orders_staging(lines_df))
    assert plan.count("regexp_extract_all") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        feed.parse_order_lines,
        feed.staged_feed,
        records.enrich_orders,
        records.current_orders,
        lines.date_format_audit,
        orders.missed_cancellations,
        restatements.summary_restatements,
        revenue.net_revenue_summary,
        trends.monthly_growth,
        trends.daily_revenue_trend,
        trends.daily_order_anomalies,
    ],
)
def test_generated_methods_stay_under_jit_limit(spark, odd_dir, plan_of, query):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(query(spark, odd_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT
