"""Registry of the reports, streams and stored results that the CLI exposes by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom.audits import (
    changes,
    deliveries,
    disorder,
    fields,
    layouts,
    lines,
    orders,
    sampling,
    spelling,
)
from orderloom.jobs import (
    ingest,
    recovery,
    retraction,
    star_schema,
    summary_refresh,
    upsert,
)
from orderloom.models import (
    cancellation,
    categories,
    demand,
    outcomes,
    segments,
    unusual,
)
from orderloom.plans import records
from orderloom.reports import (
    lifecycle,
    promotions,
    restatements,
    revenue,
    sketches,
    trends,
)
from orderloom.sources.store import Store
from orderloom.streaming import alerts, bursts
from orderloom.streaming import feed as feed_streams
from orderloom.streaming import records as record_streams

REPORTS = {
    report.__name__: report
    for report in (
        records.current_orders,
        records.monthly_summary,
        deliveries.feed_delivery_check,
        deliveries.resent_files,
        layouts.header_drift,
        layouts.infer_file_layouts,
        recovery.recover_misread_files,
        recovery.rejoin_broken_records,
        lines.run_reconciliation,
        lines.date_format_audit,
        fields.record_column_profile,
        fields.label_variants,
        orders.duplicate_order_conflicts,
        orders.missed_cancellations,
        orders.price_outliers,
        orders.order_id_variants,
        changes.staging_changes,
        disorder.log_disorder_profile,
        spelling.category_spelling_clusters,
        sampling.stratified_audit_sample,
        revenue.summary_rollup,
        revenue.order_flag_cube,
        revenue.top_categories_per_month,
        revenue.top_orders_per_category,
        revenue.net_revenue_summary,
        revenue.revenue_concentration,
        restatements.summary_restatements,
        trends.monthly_growth,
        trends.daily_revenue_trend,
        trends.daily_order_anomalies,
        lifecycle.status_transitions,
        lifecycle.order_status_funnel,
        lifecycle.fulfilment_lead_times,
        lifecycle.open_order_backlog,
        lifecycle.late_arrival_profile,
        promotions.promotion_code_performance,
        promotions.promotion_order_comparison,
        promotions.promotion_code_groups,
        promotions.frequent_promotion_sets,
        sketches.approx_distinct_orders,
        sketches.approx_revenue_quantiles,
        sketches.approx_hot_order_ids,
        outcomes.status_outcome_odds,
        cancellation.cancellation_risk_model,
        demand.category_demand_forecast,
        demand.price_elasticity,
        categories.missing_category_model,
        segments.order_segments,
        unusual.unusual_order_scores,
    )
}

STREAMS = {
    "staging": feed_streams.start_feed_to_staging,
    "clean-records": record_streams.start_clean_records,
    "summary": record_streams.start_monthly_summary,
    "intake": record_streams.start_intake_windows,
    "bursts": bursts.start_order_bursts,
    "alerts": alerts.start_unshipped_alerts,
}

STORED_RESULTS: dict[str, Callable[[Store], DataFrame]] = {
    "staging": lambda store: store.read(upsert.STAGED_ORDERS),
    "summary": summary_refresh.stored_summary,
    "rejects": lambda store: store.read(ingest.QUARANTINE),
    "files": lambda store: store.read(ingest.LOADED_FILES),
    "retractions": retraction.retraction_report,
    "star": star_schema.read_orders,
    "senders": lambda store: store.read(feed_streams.SENDER_REJECTS),
    "intake": lambda store: store.read(record_streams.INTAKE_WINDOWS),
    "bursts": bursts.stored_bursts,
    "alerts": lambda store: store.read(alerts.UNSHIPPED_ALERTS),
}
