"""Tests that evaluate models on holdout data or against brute-force reference implementations."""

import math
from collections import Counter
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence

from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.models import (
    cancellation,
    categories,
    demand,
    outcomes,
    segments,
    unusual,
)
from orderloom.plans.records import (
    current_orders,
    enriched_records,
    get_latest_valid_records,
    read_order_events,
    read_priced_orders,
)
from orderloom.sources import tables
from orderloom.sql_definitions import load_definition
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    make_record,
    make_records_df,
)

HOLDOUT_RECORDS_SQL = load_definition("later_openings")
ACTUAL_AND_BASELINE_SQL = load_definition("actual_and_mean_demand")


@pytest.mark.parametrize(
    "model",
    [
        cancellation.cancellation_risk_model,
        categories.missing_category_model,
        demand.category_demand_forecast,
        outcomes.status_outcome_odds,
        segments.order_segments,
        unusual.unusual_order_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


def test_cancellation_risk_meets_holdout_auc_threshold(spark, sample_dir):
    scored_df = cancellation.cancellation_risk_model(spark, sample_dir)
    assert_matches_sql(scored_df.drop("risk"), HOLDOUT_RECORDS_SQL, sample_dir)
    pdf = scored_df.toPandas()
    ranks, cancelled = pdf.risk.rank(), pdf.cancelled
    auc = (ranks[cancelled].mean() - (cancelled.sum() + 1) / 2) / (~cancelled).sum()
    assert auc >= 0.68


def test_cancellation_risk_is_independent_of_future_data_and_row_order(
    spark, odd_dir, tmp_path
):
    scored_df = cancellation.cancellation_risk_model(spark, odd_dir)
    assert_matches_sql(scored_df.drop("risk"), HOLDOUT_RECORDS_SQL, odd_dir)
    assert all(0 < row.risk < 1 for row in scored_df.collect())

    records_df = tables.order_records(spark, odd_dir)
    is_training = col("ingestion_ts") < timestamp_ntz_literal(cancellation.TRAINING_END)
    model_path = str(tmp_path / "model")
    cancellation.train(
        cancellation.get_initial_records(records_df.where(is_training).repartition(3)),
        model_path,
    )
    rescored_df = cancellation.score(
        cancellation.get_initial_records(records_df).where(~is_training), model_path
    )
    assert_rows(
        rescored_df.select("order_id", "risk"),
        scored_df.select("order_id", "risk").collect(),
    )


def test_forecast_beats_yearly_mean_without_data_leakage(spark, sample_dir):
    forecast_df = demand.category_demand_forecast(spark, sample_dir)
    assert_matches_sql(
        forecast_df.drop("forecast_orders"), ACTUAL_AND_BASELINE_SQL, sample_dir
    )
    pdf = forecast_df.toPandas()
    error = (pdf.forecast_orders - pdf.actual_orders).abs().sum()
    assert error <= 0.75 * (pdf.baseline_orders - pdf.actual_orders).abs().sum()

    train_df = current_orders(spark, sample_dir).where(
        "order_year * 100 + order_month <= 202409"
    )
    train_only_forecast_df = demand.forecast_demand(train_df).drop("actual_orders")
    assert_rows(train_only_forecast_df, forecast_df.drop("actual_orders").collect())


def make_monthly_orders(spark, counts: dict[tuple[str, int], int]):
    """Create the given number of orders per (category, month), where month 0 is January 2020."""
    rows = [
        (name, 2020 + month // 12, month % 12 + 1, n)
        for (name, month), n in counts.items()
    ]
    counts_df = make_df(
        spark, rows, "category string, order_year int, order_month int, orders int"
    )
    return counts_df.withColumn("order", explode(sequence(lit(1), "orders")))


def test_forecast_tracks_fourfold_annual_growth(spark):
    counts = {("Books", month): round(4 ** (month / 12)) for month in range(60)}
    for row in demand.forecast_demand(make_monthly_orders(spark, counts)).collect():
        assert row.forecast_orders == pytest.approx(row.actual_orders, rel=0.03)


def test_forecast_uses_older_history_and_smooths_low_counts(spark):
    def forecast_books(counts):
        forecast_df = demand.forecast_demand(
            make_monthly_orders(spark, counts), horizon=1
        )
        return forecast_df.where("category = 'Books'").first().forecast_orders

    flat_counts = {
        (name, month): 10 for name in ("Books", "Toys") for month in range(24, 57)
    }
    assert forecast_books(flat_counts) == pytest.approx(10)
    assert (
        forecast_books(flat_counts | {("Books", month): 20 for month in range(12)})
        > 10.5
    )
    assert (
        10
        < forecast_books({("Books", 44): 1, ("Books", 45): 10, ("Books", 56): 9})
        < 20
    )


def test_forecast_handles_sparse_history(spark, odd_dir):
    forecast_df = demand.category_demand_forecast(spark, odd_dir)
    assert_matches_sql(
        forecast_df.drop("forecast_orders"), ACTUAL_AND_BASELINE_SQL, odd_dir
    )
    assert all(0 <= row.forecast_orders < math.inf for row in forecast_df.collect())


def test_category_model_beats_majority_class_baseline(spark, sample_dir):
    orders_pdf = read_priced_orders(spark, sample_dir).toPandas()
    is_training = (orders_pdf.category != "") & (
        orders_pdf.ingestion_ts < categories.TRAINING_END
    )
    predictions_pdf = categories.missing_category_model(spark, sample_dir).toPandas()
    assert sorted(predictions_pdf.order_id) == sorted(orders_pdf.order_id[~is_training])
    assert set(predictions_pdf.predicted_category) <= set(
        orders_pdf.category[is_training]
    )
    labelled_pdf = predictions_pdf[predictions_pdf.category != ""]
    baseline_accuracy = (
        labelled_pdf.category == orders_pdf.category[is_training].mode()[0]
    ).mean()
    assert (
        labelled_pdf.category == labelled_pdf.predicted_category
    ).mean() >= baseline_accuracy + 0.15


def test_category_model_handles_unseen_prices_and_empty_training_set(spark):
    def make_orders(*rows):
        return get_latest_valid_records(make_records_df(spark, rows))

    sofa_record = make_record(3, "c", category="Sofas", amount=900.0)
    train_df = make_orders(make_record(1, "a"), make_record(2, "b"), sofa_record)
    unseen_df = make_orders(
        make_record(4, "dear", amount=880.0, qty=2**62),
        make_record(5, "odd", amount=5e-324),
    )
    predictions_df = categories.predict(unseen_df, categories.fit(train_df))
    assert_rows(
        predictions_df.select("order_id", "predicted_category"),
        [("dear", "Sofas"), ("odd", "Books")],
    )
    untrained_predictions_df = categories.predict(
        unseen_df, categories.fit(make_orders())
    )
    assert_rows(
        untrained_predictions_df.select("predicted_category"), [(None,), (None,)]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_segments_are_compact_converged_and_deterministic(spark, request, folder):
    orders_df = read_priced_orders(spark, request.getfixturevalue(folder))
    pdf = (
        segments.segment_orders(orders_df)
        .toPandas()
        .merge(orders_df.toPandas(), validate="1:1")
    )
    assert len(pdf) == orders_df.count()
    log_features = np.log(pdf[["qty", "amount"]].to_numpy())
    points = pdf[["qty_score", "amount_score"]].to_numpy()
    assert np.allclose(points, log_features / log_features.std(axis=0))

    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment]
    assert (
        assigned_sq_distances.sum()
        <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    rerun_df = segments.segment_orders(orders_df.repartition(3)).select(
        "order_id", "segment"
    )
    assert_rows(rerun_df, zip(pdf.order_id, pdf.segment.tolist()))


@pytest.mark.parametrize("count", [7, 49])
def test_identical_orders_form_one_segment(spark, count):
    orders_df = get_latest_valid_records(
        make_records_df(spark, [make_record(n, str(n)) for n in range(count)])
    )
    segmented_df = segments.segment_orders(orders_df.repartition(7)).drop("order_id")
    assert_rows(segmented_df, [(0.0, math.log(10), 0)] * count)


def test_injected_anomalies_score_highest(spark):
    anomalies = {
        "price": {"amount": 1000.0},
        "quantity": {"qty": 5_000_000_000},
        "flags": {"is_b2b": "true", "ship_service_level": "Expedited"},
        "promotions": {"promotion_ids": "A,B,C,D,E,F,G,H"},
        "category": {"category": None},
    }
    rows = [
        make_record(-n, name, **overrides)
        for n, (name, overrides) in enumerate(anomalies.items(), 1)
    ]
    rows += [make_record(n, f"book {n}", qty=1 + n % 2) for n in range(200)]
    rows += [
        make_record(n, f"sofa {n}", category="Sofas", amount=1000.0)
        for n in range(200, 300)
    ]
    scored_df = unusual.score_orders(
        get_latest_valid_records(make_records_df(spark, rows))
    )
    assert scored_df.count() == len(rows)
    top_df = scored_df.orderBy(desc("score")).limit(5).select("order_id", "main_reason")
    assert_rows(top_df, [(name, name) for name in anomalies])


def test_orders_with_non_finite_revenue_are_scored_as_anomalies(spark, odd_dir):
    rows = [
        make_record(-1, "nan", amount=math.nan),
        make_record(-2, "inf", amount=math.inf),
    ]
    rows += [make_record(n, f"book {n}", amount=1.0) for n in range(100)]
    scored_df = unusual.score_orders(
        get_latest_valid_records(make_records_df(spark, rows))
    )
    top_df = scored_df.orderBy(desc("score")).limit(2).select("order_id", "main_reason")
    assert_rows(top_df, [("nan", "price"), ("inf", "price")])
    expected_ids = current_orders(spark, odd_dir).select("order_id").collect()
    assert_rows(
        unusual.unusual_order_scores(spark, odd_dir).select("order_id"), expected_ids
    )


def reference_outcome_probabilities(events_df) -> list[tuple]:
    """Compute absorption probabilities from each status over 2**40 steps by matrix squaring."""
    transitions = Counter()
    events = sorted(
        events_df.select("order_id", "ingestion_ts", "record_id", "status").collect()
    )
    for _, rows in groupby(events, lambda row: row.order_id):
        transitions.update(
            pairwise([*(status for status, _ in groupby(r.status for r in rows)), None])
        )
    statuses = sorted({src for src, _ in transitions})
    counts = np.array(
        [[transitions[src, dst] for dst in [*statuses, None]] for src in statuses]
    )
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    transient, absorbed = probabilities[:, :-1], np.diag(probabilities[:, -1])
    for _ in range(40):
        if transient.any():
            absorbed = absorbed + np.einsum("ij,jk", transient, absorbed)
            transient = np.einsum("ij,jk", transient, transient)
    return [
        (statuses[start], statuses[end], absorbed[start, end])
        for start, end in np.argwhere(absorbed)
    ]


@pytest.mark.parametrize("block_statuses", [512, 3])
def test_outcome_probabilities_match_reference(spark, odd_dir, block_statuses):
    # Add a disconnected chain of statuses in which only the last is terminal.
    chain = [make_record(10_000 + n, "line", n, status=f"Step {n}") for n in range(12)]
    events_df = read_order_events(spark, odd_dir).unionByName(
        enriched_records(make_records_df(spark, chain))
    )
    assert_rows(
        outcomes.compute_outcome_probabilities(events_df, block_statuses),
        reference_outcome_probabilities(events_df),
        1e-9,
    )


@pytest.mark.parametrize(("statuses", "orders"), [(20, 500), (150, 1), (600, 40)])
def test_outcome_probabilities_with_many_statuses_and_long_histories(
    spark, statuses, orders
):
    status_ids = [*range(statuses), *Random(0).choices(range(statuses), k=1400)]
    rows = [
        make_record(n, str(n % orders), n, status=f"S{status_id}")
        for n, status_id in enumerate(status_ids)
    ]
    events_df = enriched_records(make_records_df(spark, rows))
    probabilities_df = outcomes.compute_outcome_probabilities(events_df)
    assert_rows(probabilities_df, reference_outcome_probabilities(events_df), 1e-9)
    totals_df = (
        probabilities_df.groupBy("status").agg(F.sum("probability")).drop("status")
    )
    assert_rows(totals_df, [(1.0,)] * statuses, 1e-12)
