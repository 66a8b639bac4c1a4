"""Skew-tolerant operations on ordered event sequences per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from orderloom.operators.skew import (
    SLICE_COLUMN,
    LookupTable,
    broadcast_if_small,
    build_hot_key_predicate,
    repartition_by_slice,
    assign_range_slices,
)
from orderloom.sources.scratch import materialize


def collapse_runs(
    events: DataFrame, key: str, order_by: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Keep the first event of each run of consecutive events with equal `value_columns` per key.

    The result has the columns named in the arguments, plus `run_no` (1-based within the key) and
    `next_run` (the next run's `order_by` and `value_columns`, or null for the last run).
    Events that tie on `order_by` must be exact duplicates.

    Non-hot keys use a single window. Hot keys are split into range slices, which are collapsed in
    parallel before merging the runs that span slice boundaries.
    """
    events = events.select(key, *order_by, *value_columns)
    is_hot = build_hot_key_predicate(events, key)
    if is_hot is None:
        return _collapse_partition_runs(events, [key], order_by, value_columns)
    non_hot_runs = _collapse_partition_runs(
        events.filter(~is_hot), [key], order_by, value_columns
    )
    sliced = assign_range_slices(events.filter(is_hot).distinct(), [key, *order_by])
    hot_runs = materialize(
        _collapse_partition_runs(
            repartition_by_slice(sliced), [key, SLICE_COLUMN], order_by, value_columns
        )
    )
    return non_hot_runs.unionByName(
        _merge_boundary_runs(hot_runs, key, order_by, value_columns)
    )


def _collapse_partition_runs(
    events: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy("_hash", *partition_by).orderBy(*order_by)
    state = struct(*value_columns)
    return (
        events.withColumn("_hash", xxhash64(*partition_by))
        .withColumn("_repeats", state.eqNullSafe(lag(state).over(window)))
        .filter(~col("_repeats"))
        .select(
            *events.columns,
            row_number().over(window).cast("long").alias("run_no"),
            lead(struct(*order_by, *value_columns)).over(window).alias("next_run"),
        )
    )


def _merge_boundary_runs(
    runs: DataFrame, key: str, order_by: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Merge per-slice runs into per-key runs, using one summary row per slice."""
    slice_summaries = runs.groupBy(key, SLICE_COLUMN).agg(
        count("*").alias("runs"),
        min_by(struct(*value_columns), "run_no").alias("first_state"),
        max_by(struct(*value_columns), "run_no").alias("last_state"),
        min_by(struct(*order_by, *value_columns), "run_no").alias("first_run"),
        min_by("next_run", "run_no").alias("second_run"),
    )
    running_window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    following_window = (
        Window.partitionBy(key)
        .orderBy(desc(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("_continues")
    new_run_count = col("runs") - is_continuation.cast("long")
    first_new_run = when(is_continuation, col("second_run")).otherwise(col("first_run"))
    boundaries = slice_summaries.withColumn(
        "_continues",
        col("first_state").eqNullSafe(lag("last_state").over(running_window)),
    ).select(
        key,
        SLICE_COLUMN,
        is_continuation,
        (F.sum(new_run_count).over(running_window) - col("runs")).alias("_shift"),
        last(first_new_run, ignorenulls=True)
        .over(following_window)
        .alias("_following"),
    )
    return (
        runs.join(broadcast_if_small(boundaries), [key, SLICE_COLUMN])
        .filter(~(is_continuation & (col("run_no") == 1)))
        .select(
            key,
            *order_by,
            *value_columns,
            (col("run_no") + col("_shift")).alias("run_no"),
            coalesce("next_run", "_following").alias("next_run"),
        )
    )


def find_first_following_event(
    events: DataFrame, key: str, start: Column, follower: Column, *extra_aggs: Column
) -> DataFrame:
    """Find each key's first start event and the first follower event at or after it.

    `start` and `follower` evaluate to an event's position, or null for other event types. The
    result has one row per key, with the `start` and `follower` positions and any `extra_aggs`.

    A single aggregation resolves nearly all keys. Only keys with follower events on both sides of
    the start need a second pass over their events.
    """
    key_summaries = materialize(
        events.groupBy(key).agg(
            F.min(start).alias("start"),
            F.min(follower).alias("_first"),
            (F.max(follower) >= F.min(start)).alias("_followed"),
            *extra_aggs,
        )
    )
    precedes_start = col("_first") < col("start")
    unresolved_keys = key_summaries.filter(precedes_start & col("_followed")).select(
        key, "start"
    )
    resolved_followers = (
        LookupTable(unresolved_keys, key)
        .join_to(events.filter(follower.isNotNull()))
        .filter(follower >= col("start"))
        .groupBy(key)
        .agg(F.min(follower).alias("follower"))
    )
    return (
        key_summaries.join(resolved_followers, key, "left")
        .withColumn(
            "follower", when(~precedes_start, col("_first")).otherwise(col("follower"))
        )
        .drop("_first", "_followed")
    )
