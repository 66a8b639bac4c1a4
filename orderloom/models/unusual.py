"""Histogram-based outlier scores for orders (after Goldstein and Dengel, 2012)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    greatest,
    lit,
    log2,
    size,
    struct,
    when,
)

from orderloom.functions.numbers import is_finite
from orderloom.functions.orders import promotion_codes
from orderloom.operators.skew import LookupTable
from orderloom.plans.records import current_orders
from orderloom.sources.scratch import materialize

# Maps each reason to (feature columns to score, columns that define the comparison group).
_FEATURES_BY_REASON = {
    "price": (["price_band"], ["category"]),
    "quantity": (["qty_band"], ["category", "is_b2b"]),
    "flags": (["is_b2b", "is_express"], ["category"]),
    "promotions": (["code_band"], ["category"]),
}
_FEATURE_COLUMNS = (
    "price_band",
    "qty_band",
    "code_band",
    "is_b2b",
    "is_express",
    "category",
)
_OUTPUT_COLUMNS = (
    "order_id",
    "category",
    "qty",
    "amount",
    "is_b2b",
    "is_express",
    "code_count",
)
# Sentinel bin for orders with NaN or infinite revenue, outside the range of real price bins.
_UNPRICED_BIN = 10_000


def score_orders(orders: DataFrame) -> DataFrame:
    """Compute each order's outlier `score` and its `main_reason`; higher is more anomalous.

    Each feature contributes the log2 ratio of its modal frequency to the frequency of the order's
    value. Category is compared across all orders; price, quantity, flags and promotion code count
    are compared within the category. An order with the modal value for every feature scores 0.
    """
    code_count = when(col("has_promotion"), size(promotion_codes())).otherwise(0)
    price_bin = floor(log2("amount") * 2)
    bins = {
        "price_band": when(is_finite("revenue"), price_bin).otherwise(_UNPRICED_BIN),
        "qty_band": floor(log2("qty")),
        "code_band": floor(log2(col("code_count") + 1)),
    }
    features = (
        materialize(
            orders.withColumn("code_count", code_count).select(
                *_OUTPUT_COLUMNS, "revenue"
            )
        )
        .withColumns(bins)
        .withColumn("cell", concat_ws(":", *_FEATURE_COLUMNS))
    )
    max_category_count = (
        features.groupBy("category").count().agg(F.max("count")).first()[0]
    )
    cell_scores = _score_cells(
        features.groupBy("cell", *_FEATURE_COLUMNS).count(), max_category_count
    )
    return (
        LookupTable(cell_scores, "cell")
        .join_to(features)
        .select(*_OUTPUT_COLUMNS, "score", "main_reason")
    )


def _score_cells(cells: DataFrame, max_category_count: int | None) -> DataFrame:
    """Score each combination of bins. There are few per category, regardless of order volume."""

    def count_orders_by(*columns: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*columns))

    cells = cells.withColumn("in_category", count_orders_by("category")).withColumns(
        {
            reason: count_orders_by(*group_keys, *features)
            for reason, (features, group_keys) in _FEATURES_BY_REASON.items()
        }
    )
    scores = {"category": log2(lit(max_category_count) / col("in_category"))}
    for reason, (_, group_keys) in _FEATURES_BY_REASON.items():
        scores[reason] = log2(
            F.max(reason).over(Window.partitionBy(*group_keys)) / col(reason)
        )
    reasons = [
        struct(scores[name].alias("bits"), lit(name).alias("name")) for name in scores
    ]
    return cells.select(
        "cell",
        F.round(sum(scores.values()), 4).alias("score"),
        greatest(*reasons).alias("strongest"),
    ).withColumn("main_reason", when(col("score") > 0, col("strongest.name")))


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier score and its main reason for each current order."""
    return score_orders(current_orders(spark, data_dir))
