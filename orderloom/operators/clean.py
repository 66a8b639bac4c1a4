"""Filters that remove invalid orders from typed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from orderloom.functions.orders import CANCELLED, is_valid
from orderloom.functions.text import is_word, strip
from orderloom.schemas import MEASURES


def filter_positive(rows: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Keep the rows in which all `columns` are positive. NaN passes; null does not."""
    for name in columns:
        rows = rows.filter(col(name) > 0)
    return rows


def get_invalid_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that `filter_positive` drops, with the first `reason` that applies."""
    reason = (
        when(col("qty").isNull(), "missing_qty")
        .when(col("amount").isNull(), "missing_amount")
        .when(col("qty") <= 0, "nonpositive_qty")
        .otherwise("nonpositive_amount")
    )
    return rows.filter(~is_valid()).withColumn("reason", reason)


def drop_cancelled_empty(rows: DataFrame) -> DataFrame:
    """Drop only cancelled orders whose quantity and amount are both zero.

    This is the lenient alternative to `filter_positive`: it keeps refunds and free goods.
    """
    is_cancelled = is_word(strip(col("status")), CANCELLED.lower())
    return rows.filter(
        ~(col("qty").eqNullSafe(0) & col("amount").eqNullSafe(0) & is_cancelled)
    )
