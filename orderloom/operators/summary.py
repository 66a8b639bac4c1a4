"""Aggregations over staged orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    lit,
    raise_error,
    struct,
    to_json,
    try_sum,
)

from orderloom.functions.money import sum_money
from orderloom.schemas import SUMMARY_KEY


def order_totals() -> list[Column]:
    """Return the `total_orders`, `total_units` and `total_revenue` aggregates for staged orders."""
    return [
        count("*").alias("total_orders"),
        F.sum("qty").alias("total_units"),
        sum_money("revenue").alias("total_revenue"),
    ]


def combined_totals() -> list[Column]:
    """Return aggregates that roll up existing `order_totals` to a coarser grain."""
    return [
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_units").alias("total_units"),
        sum_money("total_revenue").alias("total_revenue"),
    ]


def monthly_summary(orders: DataFrame) -> DataFrame:
    """Aggregate staged orders by category and month, grouping undated orders under a null month.

    If a group's unit total overflows 64 bits, the query fails with an error naming that group.
    """
    total_orders, _, total_revenue = order_totals()
    group_key = to_json(struct(*SUMMARY_KEY))
    overflow_error = raise_error(
        concat(lit("total_units exceeds 64 bits in the group "), group_key)
    )
    total_units = coalesce(try_sum("qty"), overflow_error).alias("total_units")
    return orders.groupBy(*SUMMARY_KEY).agg(total_orders, total_units, total_revenue)
