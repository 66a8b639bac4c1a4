"""Naive Bayes classifier that predicts an order's category from its price and quantity.

The model is a table of counts. It is trained in a single aggregation, supports any number of labels
and gives the same predictions regardless of how the input is partitioned.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    log,
    log2,
    min_by,
    sequence,
    struct,
    zeroifnull,
)

from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.operators.skew import LookupTable
from orderloom.plans.records import read_priced_orders
from orderloom.sources.scratch import materialize

TRAINING_END = datetime(2024, 7, 1)

# Price bins are about 6% wide. Counts are smoothed across nearby bins with a triangular kernel.
_BANDS_PER_LOG_UNIT = 16
_SMOOTHING_RADIUS = 3
# Additive smoothing: one pseudo-count per category is spread over this many quantity bins.
_SIZE_PRIOR_WEIGHT = 10


def _add_feature_bins(orders: DataFrame) -> DataFrame:
    # B2B orders have larger quantities, so they get separate quantity bins.
    return orders.withColumns(
        {
            "price_band": floor(log("amount") * _BANDS_PER_LOG_UNIT),
            "size_class": floor(log2("qty")) * 2 + col("is_b2b").cast("long"),
        }
    )


def fit(labelled_orders: DataFrame) -> DataFrame:
    """Count orders by category, price bin and quantity bin."""
    return (
        _add_feature_bins(labelled_orders)
        .groupBy("category", "price_band", "size_class")
        .count()
    )


def predict(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_category`, using the majority class for prices far from any training data."""
    category_counts = model.groupBy("category").agg(F.sum("count").alias("in_category"))
    size_counts = model.groupBy("category", "size_class").agg(
        F.sum("count").alias("of_size")
    )
    offset = col("offset")
    price_counts = (
        model.withColumn(
            "offset", explode(sequence(lit(-_SMOOTHING_RADIUS), lit(_SMOOTHING_RADIUS)))
        )
        .groupBy("category", (col("price_band") + offset).alias("price_band"))
        .agg(
            F.sum(col("count") * (_SMOOTHING_RADIUS + 1 - F.abs(offset))).alias(
                "at_price"
            )
        )
    )

    # Orders in the same bins get the same prediction, so a price bin's candidate categories are
    # scored once per quantity bin (at most 128) rather than once per order.
    binned = _add_feature_bins(orders).withColumn(
        "cell", concat_ws(":", "price_band", "size_class")
    )
    size_likelihood = (zeroifnull("of_size") + 1 / _SIZE_PRIOR_WEIGHT) / (
        col("in_category") + 1
    )
    score = col("at_price") * size_likelihood
    cell_predictions = (
        binned.select("cell", "price_band", "size_class")
        .distinct()
        .join(price_counts.join(category_counts, "category"), "price_band")
        .join(size_counts, ["category", "size_class"], "left")
        .groupBy("cell")
        .agg(min_by("category", struct(-score, "category")).alias("likeliest"))
    )
    majority_class = category_counts.agg(
        min_by("category", struct(-col("in_category"), "category"))
    )
    predicted = coalesce("likeliest", lit(majority_class.first()[0]))
    return (
        LookupTable(cell_predictions, "cell")
        .join_to(binned, "left")
        .select(*orders.columns, predicted.alias("predicted_category"))
    )


def missing_category_model(
    spark: SparkSession, data_dir: str, until: datetime = TRAINING_END
) -> DataFrame:
    """Train on labelled orders ingested before `until`; predict unlabelled and later orders."""
    is_training = (col("category") != "") & (
        col("ingestion_ts") < timestamp_ntz_literal(until)
    )
    orders = materialize(
        read_priced_orders(spark, data_dir).select(
            "order_id", "category", "qty", "amount", "is_b2b", "ingestion_ts"
        )
    )
    model = materialize(fit(orders.filter(is_training)))
    predictions = predict(orders.filter(~is_training), model)
    return predictions.select("order_id", "category", "predicted_category")
