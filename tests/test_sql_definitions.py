"""Tests that each exact query matches its SQL definition on realistic, edge-case and empty data."""

import pytest

from orderloom.audits import (
    changes,
    deliveries,
    disorder,
    fields,
    layouts,
    lines,
    orders,
    spelling,
)
from orderloom.jobs import (
    backfill,
    gated_load,
    history,
    jsonl_load,
    quarantine,
    retraction,
    summary_refresh,
    upsert,
)
from orderloom.models import demand
from orderloom.plans import feed, records, steps
from orderloom.reports import lifecycle, promotions, restatements, revenue, trends
from orderloom.sql_definitions import load_definition
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, configured

DEFINITIONS = {
    steps.split_csv_fields: "split_lines",
    steps.cast_measures: "line_measures",
    steps.default_optional_fields: "optional_fields",
    steps.drop_malformed: "well_formed_lines",
    steps.stamp_ingestion: "data_lines",
    steps.filter_positive: "positive_records",
    steps.strip_text: "tidy_records",
    steps.title_case: "record_labels",
    steps.add_revenue: "record_revenue",
    steps.flag_promotion: "promotion_flags",
    steps.flag_b2b: "business_flags",
    steps.flag_express: "express_flags",
    steps.add_order_period: "record_periods",
    steps.write_jsonl: "published_orders",
    steps.overwrite_table: "published_orders",
    feed.parse_order_lines: "parsed_lines",
    feed.staged_feed: "staged_feed",
    records.parse_order_dates: "order_dates",
    records.enrich_orders: "enriched_records",
    records.drop_cancelled_empty: "log_without_empty_cancellations",
    records.dedup_latest: "compacted_log",
    records.current_orders: "current_orders",
    records.monthly_summary: "monthly_summary",
    gated_load.quality_gated_load: "gate_report",
    quarantine.parse_rejects: "rejected_lines",
    quarantine.dropped_order_records: "dropped_records",
    quarantine.replay_repaired_rejects: "replayed_rejects",
    upsert.staging_upsert: "merged_staging",
    summary_refresh.summary_incremental_refresh: "merged_summary",
    backfill.staging_month_backfill: "backfilled_staging",
    jsonl_load.staging_jsonl_to_table: "control_totals",
    retraction.retract_loaded_files: "retracted_orders",
    history.order_history: "order_history",
    deliveries.feed_delivery_check: "delivery_verdicts",
    deliveries.resent_files: "resent_files",
    layouts.header_drift: "header_layouts",
    lines.run_reconciliation: "line_outcomes",
    lines.date_format_audit: "date_formats_by_sender",
    fields.record_column_profile: "column_profile",
    fields.label_variants: "label_variants",
    orders.duplicate_order_conflicts: "order_conflicts",
    orders.missed_cancellations: "missed_cancellations",
    orders.price_outliers: "price_outliers",
    orders.order_id_variants: "id_variants",
    changes.staging_changes: "staging_changes",
    disorder.log_disorder_profile: "late_records",
    spelling.category_spelling_clusters: "spelling_clusters",
    revenue.summary_rollup: "summary_rollup",
    revenue.order_flag_cube: "flag_cube",
    revenue.top_categories_per_month: "top_categories",
    revenue.top_orders_per_category: "top_orders",
    revenue.net_revenue_summary: "net_revenue",
    revenue.revenue_concentration: "abc_classes",
    restatements.summary_restatements: "restatements",
    trends.monthly_growth: "monthly_growth",
    trends.daily_revenue_trend: "daily_revenue",
    trends.daily_order_anomalies: "anomalous_days",
    lifecycle.status_transitions: "status_transitions",
    lifecycle.order_status_funnel: "status_funnel",
    lifecycle.fulfilment_lead_times: "lead_times",
    lifecycle.open_order_backlog: "daily_backlog",
    lifecycle.late_arrival_profile: "arrival_lags",
    promotions.promotion_code_performance: "code_performance",
    promotions.promotion_order_comparison: "promoted_against_plain",
    promotions.promotion_code_groups: "code_groups",
    promotions.frequent_promotion_sets: "frequent_code_sets",
    demand.price_elasticity: "price_elasticity",
}

# These queries output the run timestamp, which a SQL definition cannot reproduce.
TIMESTAMPED_QUERIES = {steps.stamp_ingestion, feed.parse_order_lines, feed.staged_feed}
# These queries output unrounded statistics, whose last digits depend on summation order.
UNROUNDED_QUERIES = {
    trends.daily_order_anomalies,
    lifecycle.status_transitions,
    lifecycle.fulfilment_lead_times,
    promotions.promotion_code_performance,
    promotions.promotion_order_comparison,
    demand.price_elasticity,
}

parametrize_queries = pytest.mark.parametrize(
    "query", DEFINITIONS, ids=lambda query: query.__name__
)


def assert_matches_definition(spark, query, data_dir):
    result_df = query(spark, data_dir)
    if query in TIMESTAMPED_QUERIES:
        result_df = result_df.drop("ingestion_ts")
    tolerance = 1e-9 if query in UNROUNDED_QUERIES else 0.0
    assert_matches_sql(
        result_df, load_definition(DEFINITIONS[query]), data_dir, tolerance
    )


@parametrize_queries
def test_matches_sql_on_realistic_tables(spark, sample_dir, query):
    assert_matches_definition(spark, query, sample_dir)


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_large_data_settings(
    spark, odd_dir, query
):
    with configured(spark, LARGE_DATA_SETTINGS):
        assert_matches_definition(spark, query, odd_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_definition(spark, query, empty_dir)
