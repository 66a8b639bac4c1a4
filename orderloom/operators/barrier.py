"""Optimiser barrier that stops predicate pushdown from duplicating expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns like `withColumns`, but block pushdown of later filters on them.

    Spark pushes a filter below a projection by inlining the full expression of each column the
    filter references. It cannot push a filter through a generator, so the columns are produced by
    a single-row generator. The trade-off is that they are computed even when unused.
    """
    values = struct(*(value.alias(f"_{name}") for name, value in columns.items()))
    return (
        rows.select("*", inline(array(values)))
        .withColumns({name: col(f"_{name}") for name in columns})
        .drop(*(f"_{name}" for name in columns))
    )
