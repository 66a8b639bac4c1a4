"""Edge-case tests for each audit and report, using small inputs and hand-computed results."""

import math
from datetime import date

import pytest

from orderloom import schemas
from orderloom.audits import (
    deliveries,
    disorder,
    fields,
    layouts,
    lines,
    orders,
    spelling,
)
from orderloom.reports import lifecycle, promotions, restatements, revenue, trends
from tests.support import HEADER, START_TS, assert_rows, make_record, write_parquet_rows

JANUARY = date(2024, 1, 1)


@pytest.fixture
def on_log(spark, tmp_path_factory):
    """Run a report on records given as (order ID, hour, field overrides) tuples."""

    def run_report(report, *rows: tuple[str, float, dict]):
        data_dir = tmp_path_factory.mktemp("log")
        records = [
            make_record(i, order_id, hour, **overrides)
            for i, (order_id, hour, overrides) in enumerate(rows)
        ]
        write_parquet_rows(
            data_dir / "order_records.parquet", records, schemas.ORDER_RECORDS
        )
        return report(spark, str(data_dir))

    return run_report


@pytest.fixture
def on_orders(on_log):
    """Run a report on orders "a", "b" and so on, built from one list of values per column."""

    def run_report(report, **columns: list):
        rows = [
            dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
        ]
        return on_log(
            report, *((chr(ord("a") + i), 0, row) for i, row in enumerate(rows))
        )

    return run_report


@pytest.fixture
def on_files(spark, tmp_path):
    """Run a report on feed files and their declared line counts.

    All manifest entries have the same sender and the timestamp `START_TS`.
    """

    def run_report(
        report,
        files: dict[int, list[str]],
        declared_counts: dict[int, int | None] | None = None,
    ):
        feed_rows = [
            (file_id, line_no, line)
            for file_id, file_lines in files.items()
            for line_no, line in enumerate(file_lines, 1)
        ]
        manifest_rows = [
            (file_id, "path", "north", START_TS, count)
            for file_id, count in (declared_counts or {}).items()
        ]
        write_parquet_rows(
            tmp_path / "order_feed.parquet", feed_rows, schemas.ORDER_FEED
        )
        write_parquet_rows(
            tmp_path / "feed_files.parquet", manifest_rows, schemas.FEED_FILES
        )
        return report(spark, str(tmp_path))

    return run_report


def build_status_changes(order_id: str, *steps: tuple[float, str]) -> list[tuple]:
    return [(order_id, hour, {"status": status}) for hour, status in steps]


def test_delivery_check_compares_files_with_manifest(on_files):
    files = dict.fromkeys([1, 2, 3, 4, 5], [HEADER, ""])
    deliveries_df = on_files(
        deliveries.feed_delivery_check, files, {1: 2, 2: 3, 3: 1, 4: None, 6: None}
    )
    verdicts = ["complete", "short", "long", "undeclared", "unlisted", "missing"]
    assert_rows(deliveries_df.select("file_id", "verdict"), enumerate(verdicts, 1))


def test_resend_detection_requires_same_data_lines_in_same_order(on_files):
    files = {1: ["h", "x", "y"], 2: ["other", "x", "y"], 3: ["h", "y", "x"], 4: ["h"]}
    assert_rows(
        on_files(deliveries.resent_files, files),
        [(1, 2, 1, 2, False), (2, 2, 1, 2, True), (3, 2, 3, 1, False)],
    )


def test_header_drift_classifies_layouts(on_files):
    headers = {
        "\N{BOM}" + HEADER.upper(): ("standard", None),
        "order_id,order_date,status,category,qty,amount": ("short", None),
        HEADER + ",note": ("extended", None),
        "order_id,order_date,status,category,amount,qty": ("reordered", 5),
        "order_id,order_date,status,category,qty": ("renamed", None),
        "": ("unknown", 1),
    }
    drift_df = on_files(
        layouts.header_drift,
        {file_id: [header] for file_id, header in enumerate(headers)},
    )
    assert_rows(
        drift_df,
        [(file_id, *expected) for file_id, expected in enumerate(headers.values())],
    )


def test_reconciliation_accounts_for_every_line(on_files):
    files = {
        1: [HEADER, "a,,,,1,1", "b,,,,1,nan", "fault"],
        2: [HEADER, " a,,,,1,1", "b,,,,0,1"],
    }
    assert_rows(
        on_files(lines.run_reconciliation, files),
        [(1, 4, 1, 0, 1, 1), (2, 3, 0, 1, 0, 1)],
    )


def test_date_audit_counts_ambiguous_and_future_dates(on_files):
    days = ["01/01/2024", "12/01/2024", "13/01/2023", "31/02/2024"]
    files = {1: [HEADER, *(f"a,{day},,,1,1" for day in days)]}
    assert_rows(
        on_files(lines.date_format_audit, files, {1: 5}).drop("sender"),
        [
            ("dmy", 3, 1, 1, date(2023, 1, 13), date(2024, 1, 12)),
            ("none", 1, 0, 0, None, None),
        ],
    )


def test_column_profile_handles_special_floats_and_unicode(on_orders):
    amounts = [0.0, -0.0, math.nan, math.inf, None]
    labels = ["\x1c", "", "😀😀", "a", "A"]
    profile_df = on_orders(fields.record_column_profile, amount=amounts, status=labels)
    assert_rows(
        profile_df.filter("column_name IN ('amount', 'status')"),
        [
            ("amount", 5, 1, 3, None, None, 0.0, 0.0),
            ("status", 5, 0, 5, 2, 2, None, None),
        ],
    )


def test_label_variants_break_ties_lexicographically(on_orders):
    variants_df = on_orders(fields.label_variants, category=["toys", "TOYS", None, " "])
    assert_rows(
        variants_df.filter("field = 'category'").drop("field"),
        [("Toys", 2, 2, "TOYS", 1), ("", 2, 2, "", 1)],
    )


def test_conflicts_ignore_case_and_break_ties_by_record_order(on_log):
    rows = [
        ("a", 1, {"qty": 2}),
        ("a", 1, {"qty": 3}),
        ("a", 0, {"qty": 3}),
        ("a", 2, {"qty": 0}),
    ]
    rows += [
        ("b", 0, {"category": label, "amount": math.nan}) for label in ("toys", "TOYS")
    ]
    assert_rows(
        on_log(orders.duplicate_order_conflicts, *rows), [("a", 3, 1, 1, 2, 1, 1, 5)]
    )


def test_missed_cancellation_must_be_latest_record(on_log):
    cancellation = {"status": "cancelled", "qty": 0}
    rows = [
        ("a", 0, {}),
        ("a", 0, cancellation),
        ("b", 0, cancellation),
        ("b", 0, {}),
        ("c", 0, cancellation),
    ]
    missed_df = on_log(orders.missed_cancellations, *rows)
    assert_rows(missed_df, [("a", "Paid", "Books", 10.0, 1, START_TS)])


def test_price_at_exactly_ten_times_median_is_not_outlier(on_orders):
    outliers_df = on_orders(
        orders.price_outliers, amount=[0.99, 1.0, 10.0, 11.0, 100.0, 100.01]
    )
    assert_rows(
        outliers_df.drop("category"),
        [("a", 0.99, 10.0, "low"), ("f", 100.01, 10.0, "high")],
    )


def test_order_id_variants_ignore_case_and_leading_zeros(on_log):
    variants_df = on_log(
        orders.order_id_variants, ("A-007", 1, {}), ("a-7", 0, {}), ("A-70", 0, {})
    )
    assert_rows(
        variants_df.select("order_id", "is_surplus"), [("A-007", False), ("a-7", True)]
    )


def test_record_exactly_at_watermark_is_not_late(on_log):
    profile_df = on_log(
        disorder.log_disorder_profile, *(("a", hour, {}) for hour in (6, 5, 0, 6))
    )
    assert_rows(
        profile_df.filter("allowed_hours <= 6"),
        [(0, 2, 0.5), (1, 1, 0.25), (6, 0, 0.0)],
    )


def test_spelling_clusters_are_transitive_and_require_at_least_four_letters(on_orders):
    labels = ["Toys", "Tops", "Taps", "Taps", "Toy"]
    clusters_df = on_orders(spelling.category_spelling_clusters, category=labels)
    assert_rows(
        clusters_df.select("category", "canonical", "cluster_orders"),
        [
            ("Toys", "Taps", 4),
            ("Tops", "Taps", 4),
            ("Taps", "Taps", 4),
            ("Toy", "Toy", 1),
        ],
    )


def test_rollup_distinguishes_null_dates_from_subtotals(on_orders):
    rollup_df = on_orders(
        revenue.summary_rollup, order_date=["2024-01-01", ""], amount=[0.1, 0.2]
    )
    assert_rows(
        rollup_df.select("level", "order_year", "total_revenue"),
        [
            (level, *year_revenue)
            for level in ("month", "year")
            for year_revenue in ((2024, 0.1), (None, 0.2))
        ]
        + [("category", None, 0.3), ("total", None, 0.3)],
    )


def test_flag_cube(on_orders):
    cube_df = on_orders(
        revenue.order_flag_cube, is_b2b=["true", "yes"], amount=[1.0, 2.0]
    )
    assert cube_df.count() == 12
    by_b2b_df = cube_df.filter("is_express IS NULL AND has_promotion IS NULL")
    assert_rows(
        by_b2b_df.select("is_b2b", "mean_revenue", "order_share"),
        [(True, 1.0, 0.5), (False, 2.0, 0.5), (None, 1.5, 1.0)],
    )


def test_rankings_break_ties_by_code_point(on_orders):
    labels = ["É", "Z", "B", "A", "", "C", "D", "E"]
    top_categories_df = on_orders(revenue.top_categories_per_month, category=labels)
    assert_rows(
        top_categories_df.select("revenue_rank", "category", "revenue_share"),
        [
            (rank, category, 0.125)
            for rank, category in enumerate(["", "A", "B", "C", "D"], 1)
        ],
    )
    top_orders_df = on_orders(
        revenue.top_orders_per_category, amount=[1.0] * 10 + [2.0, math.inf]
    )
    assert_rows(
        top_orders_df.select("revenue_rank", "order_id"), enumerate("kabcdefghi", 1)
    )


def test_net_revenue_uses_latest_status_even_if_record_is_invalid(on_log):
    rows = [("a", 0, {"amount": 1.0}), ("a", 1, {"status": "returned", "qty": -1})]
    rows += [
        ("b", 0, {"amount": 2.0, "status": "Cancelled"}),
        ("c", 0, {"amount": 4.0}),
    ]
    summary_df = on_log(revenue.net_revenue_summary, *rows)
    assert_rows(summary_df, [("Books", 2024, 1, 3, 1, 1, 7.0, 2.0, 1.0, 4.0)])


@pytest.mark.parametrize(
    ("amounts", "classes"),
    [
        ([80.0, 15.0, 5.0], "ABC"),
        ([79.99, 15.0, 5.01], "AAB"),
        ([8e30, 2e30], "AB"),
        ([8e30, 2e30, 0.01], "AAC"),
        ([8e300, 2e300, 0.01], "AAC"),
        ([0.001, 0.001], "CC"),
    ],
)
def test_class_a_ends_at_exactly_eighty_percent_of_revenue(on_orders, amounts, classes):
    ranked_df = on_orders(revenue.revenue_concentration, amount=amounts)
    assert_rows(ranked_df.select("revenue_rank", "abc_class"), enumerate(classes, 1))


def test_record_at_month_start_restates_previous_month(on_log):
    close_hour = 31 * 24
    rows = [
        ("a", close_hour - 0.001, {}),
        ("a", close_hour, {"amount": 12.5}),
        ("b", close_hour, {}),
    ]
    restatements_df = on_log(restatements.summary_restatements, *rows)
    assert_rows(restatements_df, [("Books", 2024, 1, 1, 2, 10.0, 22.5, 12.5)])


def test_growth_ratio_is_null_when_comparison_month_is_missing(on_orders):
    days = ["2023-03-01", "2023-12-01", "2024-01-01", "2024-03-01"]
    growth_df = on_orders(
        trends.monthly_growth, order_date=days, amount=[1.0, 2.0, 4.0, 8.0]
    )
    assert_rows(
        growth_df.select("ytd_revenue", "month_ratio", "year_ratio"),
        [(1.0, None, None), (3.0, None, None), (4.0, 2.0, None), (12.0, None, 8.0)],
    )


def test_rolling_totals_include_days_before_reporting_period(on_orders):
    days = ["2022-12-04", "2022-12-05", "2022-12-26", "2023-01-01"]
    trend_df = on_orders(
        trends.daily_revenue_trend, order_date=days, amount=[8.0, 4.0, 2.0, 1.0]
    )
    first_days_df = trend_df.filter("order_day <= '2023-01-02'").drop(
        "category", "order_day"
    )
    assert_rows(first_days_df, [(1, 1.0, 3.0, 7.0), (0, 0.0, 1.0, 3.0)])


def test_any_deviation_from_zero_variance_baseline_is_anomaly(on_orders):
    daily_df = on_orders(trends.daily_order_anomalies, order_date=["2024-01-01"])
    assert_rows(daily_df.filter("is_anomaly"), [(JANUARY, 1, 0.0, 0.0, True)])


def test_transitions_handle_tied_timestamps_and_repeated_statuses(on_log):
    rows = build_status_changes(
        "a", (0, "paid"), (1, "Paid"), (3, "Held"), (3, "Paid"), (4, "Held")
    )
    assert_rows(
        on_log(lifecycle.status_transitions, *rows),
        [("Paid", "Held", 2, 1, 2.0), ("Held", "Paid", 1, 1, 0.0)],
    )


def test_funnel_counts_only_steps_reached_in_sequence(on_log):
    rows = build_status_changes("a", (0, "Paid"), (0, "Shipped"), (0, "Delivered"))
    rows += build_status_changes(
        "b", (0, "Shipped"), (0, "Paid"), (1, "Delivered")
    ) + build_status_changes("c", (0, ""))
    assert_rows(on_log(lifecycle.order_status_funnel, *rows), [(JANUARY, 3, 2, 1, 1)])


def test_lead_times_count_only_deliveries_at_or_after_shipment(on_log):
    rows = build_status_changes("a", (1, "Delivered"), (1, "Shipped"))
    rows += build_status_changes(
        "b", (0, "Delivered"), (1, "Shipped"), (6, "Delivered")
    )
    assert_rows(
        on_log(lifecycle.fulfilment_lead_times, *rows), [("regular", 2, 2.5, 0.0, 5.0)]
    )


def test_backlog_is_counted_at_end_of_day(on_log):
    rows = build_status_changes(
        "a", (0, "Pending"), (23.999, "Paid"), (48, "Delivered")
    )
    backlog_df = on_log(lifecycle.open_order_backlog, *rows).filter("open_orders > 0")
    assert_rows(backlog_df, [(JANUARY, "Paid", 1), (date(2024, 1, 2), "Paid", 1)])


def test_lag_band_bounds_are_inclusive(on_orders):
    days = ["", "2024-01-02", *(f"2023-12-{day}" for day in (31, 30, 25, 24, 2, 1))]
    bands_df = on_orders(lifecycle.late_arrival_profile, order_date=days)
    expected_counts = {
        "undated": 1,
        "future": 1,
        "0-1": 1,
        "2-7": 2,
        "8-30": 2,
        "31+": 1,
    }
    assert_rows(
        bands_df,
        [(JANUARY, band, count, count / 8) for band, count in expected_counts.items()],
    )


def test_order_revenue_is_split_across_distinct_promotion_codes(on_orders):
    performance_df = on_orders(
        promotions.promotion_code_performance, promotion_ids=["A, a,A,", "A", ","]
    )
    totals_df = performance_df.select("code", "total_revenue", "attributed_revenue")
    assert_rows(totals_df, [("A", 20.0, 15.0), ("a", 10.0, 5.0)])


def test_compares_orders_with_and_without_promotions(on_orders):
    codes = ["A", "A", "", ""]
    amounts = [7.0, 13.0, 1.0, 9.0]
    comparison_df = on_orders(
        promotions.promotion_order_comparison, promotion_ids=codes, amount=amounts
    )
    assert_rows(comparison_df, [("Books", False, 2, 2, 10.0, 5.0, 2.0, 5.0)])


def test_promotion_codes_are_grouped_transitively(on_orders):
    groups_df = on_orders(
        promotions.promotion_code_groups, promotion_ids=["C,B", "B,A", "0"]
    )
    assert_rows(groups_df, [*((code, "A", 3, 2) for code in "ABC"), ("0", "0", 1, 1)])


def test_frequent_itemsets_require_at_least_five_orders(on_orders):
    itemsets_df = on_orders(
        promotions.frequent_promotion_sets, promotion_ids=["B,A,C"] * 4 + ["A,B", ""]
    )
    assert_rows(itemsets_df, [("A", 1, 5, 1.0), ("B", 1, 5, 1.0), ("A,B", 2, 5, 1.0)])
