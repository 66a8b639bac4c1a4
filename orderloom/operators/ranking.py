"""Running totals and exact quantiles over groups too large for one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, struct, when, zeroifnull

from orderloom.operators.skew import (
    SLICE_COLUMN,
    broadcast_if_small,
    repartition_by_slice,
    assign_range_slices,
)


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals of `measures` per group of `keys`, or globally if `keys` is empty.

    Adds two struct columns, each with one field per measure: `running` is the cumulative sum
    through the current row, and `overall` is the group total. `order_by` must have no ties, and
    the measures must not be null.

    Rows are summed within range slices, so the group-level window has only one subtotal per slice.
    """
    sliced = assign_range_slices(rows, [*keys, *order_by])
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *keys,
            SLICE_COLUMN,
            _to_struct(
                {name: F.sum(name).over(preceding_window) for name in measures}
            ).alias("_before"),
            _to_struct(
                {name: F.sum(name).over(group_window) for name in measures}
            ).alias("overall"),
        )
    )
    slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = {
        name: F.sum(measure).over(slice_window) for name, measure in measures.items()
    }
    running_sums = {
        name: col("_within")[name] + zeroifnull(f"_before.{name}") for name in measures
    }
    return (
        repartition_by_slice(sliced)
        .withColumn("_within", _to_struct(local_sums))
        .join(broadcast_if_small(subtotals), [*keys, SLICE_COLUMN])
        .withColumn("running", _to_struct(running_sums))
        .drop(SLICE_COLUMN, "_within", "_before")
    )


def running_max(
    rows: DataFrame, order_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add `output_column`: the global running maximum of `value_column` through the current row."""
    sliced = assign_range_slices(rows, order_by)
    preceding_window = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_maxima = (
        sliced.groupBy(SLICE_COLUMN)
        .agg(F.max(value_column).alias(value_column))
        .select(
            SLICE_COLUMN, F.max(value_column).over(preceding_window).alias("_before")
        )
    )
    local_max = F.max(value_column).over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*order_by)
    )
    return (
        repartition_by_slice(sliced)
        .withColumn(output_column, local_max)
        .join(broadcast_if_small(preceding_maxima), SLICE_COLUMN)
        .withColumn(output_column, greatest(output_column, "_before"))
        .drop(SLICE_COLUMN, "_before")
    )


def _to_struct(fields: Mapping[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def value_distribution(
    rows: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Count the `occurrences` of each value per group, with cumulative counts for `quantile`."""
    counts = rows.groupBy(*keys, value_column).agg(count("*").alias("occurrences"))
    return running_totals(counts, keys, [value_column], {"rows": col("occurrences")})


def quantile(value_column: str, fraction: Fraction) -> Column:
    """Build an aggregate for a `value_distribution` group's value at rank ceil(fraction * n)."""
    scaled_rank = col("running.rows") * fraction.denominator
    return F.min(
        when(scaled_rank >= col("overall.rows") * fraction.numerator, col(value_column))
    )
