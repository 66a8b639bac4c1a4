"""Full load of order CSV files into a staging table and a monthly summary."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, zeroifnull

from orderloom.operators.summary import monthly_summary
from orderloom.plans.feed import split_latest_and_rejected
from orderloom.schemas import STAGING, SUMMARY, SUMMARY_KEY
from orderloom.sources.csv_files import open_lines
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.sinks import (
    DEFAULT_DATABASE,
    CatalogSink,
    JsonlSink,
    RunState,
    Sink,
    require_setting,
)

STAGING_OUTPUT = "orders_staging"
SUMMARY_OUTPUT = "orders_summary"
REJECTS_OUTPUT = "orders_rejects"

log = logging.getLogger(__name__)


class OutputsDisagree(Exception):
    """Raised when the published summary does not match the published staging rows."""


def run_etl(
    spark: SparkSession, source: str, sink: Sink, run_ts: datetime | None = None
) -> None:
    """Load the CSV files under `source` and overwrite the sink's outputs.

    Malformed lines are written to `orders_rejects` with their position and reason, without failing
    the run. All results are computed before any output is written, so a run that fails on its
    input leaves the previous outputs intact.
    """
    require_setting(source, "the input location")
    with open_lines(spark, source) as lines_df:
        latest_df, rejects_df = split_latest_and_rejected(lines_df, run_ts)
        if counts_by_reason := dict(rejects_df.groupBy("reason").count().collect()):
            reject_count = sum(counts_by_reason.values())
            log.warning(
                "%d malformed lines go to %s: %s",
                reject_count,
                REJECTS_OUTPUT,
                counts_by_reason,
            )
        publish(sink, latest_df, {REJECTS_OUTPUT: rejects_df})


def restart_etl(spark: SparkSession, source: str, sink: Sink) -> DataFrame:
    """Resume an interrupted run, rereading `source` only if staging was incomplete.

    Raises `OutputsDisagree` if the resulting summary does not match the stored staging rows.
    Returns the `compare_outputs` result as a scratch table. The staging rows are read once.
    """
    totals_df = (
        materialize(compute_staging_totals(sink))
        if sink.is_marked(RunState.STAGED)
        else None
    )
    if not finish_stopped_run(sink, totals_df):
        run_etl(spark, source, sink)
    comparison_df = materialize(compare_outputs(sink, totals_df))
    validate_outputs(sink, comparison_df)
    return comparison_df


def run_to_jsonl(spark: SparkSession, source: str, output_dir: str) -> Sink:
    """Run the full load into JSON Lines under `output_dir`."""
    sink = JsonlSink(spark, output_dir)
    run_etl(spark, source, sink)
    return sink


def run_to_tables(
    spark: SparkSession, source: str, database: str = DEFAULT_DATABASE
) -> Sink:
    """Run the full load into the tables of a catalog database."""
    sink = CatalogSink(spark, database)
    run_etl(spark, source, sink)
    return sink


def publish(
    sink: Sink, orders_df: DataFrame, side_outputs: dict[str, DataFrame]
) -> None:
    """Write the side outputs, staging table and summary, recording the run state in the sink.

    `orders_df` is read twice, so it should be materialized.
    """
    with scratch_scope():
        summary_df = materialize(monthly_summary(orders_df))
        sink.mark(RunState.STARTED)
        for name, df in side_outputs.items():
            sink.write(name, df)
        sink.write(STAGING_OUTPUT, orders_df.select(*STAGING.names))
        sink.mark(RunState.STAGED)
        _finish_run(sink, summary_df)


def finish_stopped_run(sink: Sink, totals_df: DataFrame | None = None) -> bool:
    """Write the summary if a run was interrupted after staging, and return whether it was written.

    A FINISHED marker does not prove success: a run that fails while reading leaves the previous
    marker in place. Pass `totals_df` to reuse an existing `compute_staging_totals` result.
    """
    if not sink.is_marked(RunState.STAGED):
        return False
    _finish_run(sink, compute_staging_totals(sink) if totals_df is None else totals_df)
    return True


def _finish_run(sink: Sink, summary_df: DataFrame) -> None:
    sink.write(SUMMARY_OUTPUT, summary_df)
    sink.mark(RunState.FINISHED)


def read_staging(sink: Sink) -> DataFrame:
    """Read the published staging rows."""
    return sink.read(STAGING_OUTPUT, STAGING)


def read_summary(sink: Sink) -> DataFrame:
    """Read the published summary."""
    return sink.read(SUMMARY_OUTPUT, SUMMARY)


def compute_staging_totals(sink: Sink) -> DataFrame:
    """Recompute the monthly summary from the published staging rows."""
    return monthly_summary(read_staging(sink))


def compare_outputs(sink: Sink, totals_df: DataFrame | None = None) -> DataFrame:
    """Reconcile each group in the stored summary against the stored staging rows.

    `staged_orders` is the staging row count, and `agrees` is true if all three totals match. Groups
    missing from the summary have null totals. Pass `totals_df` to reuse an existing
    `compute_staging_totals` result.
    """
    measures = [name for name in SUMMARY.names if name not in SUMMARY_KEY]
    stored_df = read_summary(sink)
    expected_df = compute_staging_totals(sink) if totals_df is None else totals_df
    join_condition = [
        stored_df[name].eqNullSafe(expected_df[name]) for name in SUMMARY_KEY
    ]
    stored_totals, expected_totals = (
        [df[name] for name in measures] for df in (stored_df, expected_df)
    )
    return stored_df.join(expected_df, join_condition, "full").select(
        *(
            coalesce(stored_df[name], expected_df[name]).alias(name)
            for name in SUMMARY_KEY
        ),
        *stored_totals,
        zeroifnull(expected_df["total_orders"]).alias("staged_orders"),
        (struct(*stored_totals) == struct(*expected_totals)).alias("agrees"),
    )


def validate_outputs(sink: Sink, comparison_df: DataFrame | None = None) -> None:
    """Raise `OutputsDisagree` if any summary group does not match the staging rows.

    Pass `comparison_df` to reuse an existing `compare_outputs` result.
    """
    comparison_df = compare_outputs(sink) if comparison_df is None else comparison_df
    if mismatch_count := comparison_df.filter(~col("agrees")).count():
        raise OutputsDisagree(
            f"summary and staging disagree in {mismatch_count} groups"
        )
