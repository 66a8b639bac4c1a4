"""Predict order cancellation risk with logistic regression on each order's initial record."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, lower, rint, when

from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.functions.numbers import is_finite
from orderloom.functions.orders import CANCELLED
from orderloom.models.training import WEIGHT_COLUMN, weighted_cells
from orderloom.operators.clean import filter_positive
from orderloom.operators.dedup import dedup_earliest
from orderloom.operators.parse import strip_text
from orderloom.plans.records import RECORD_SORT_KEYS, enriched_records
from orderloom.sources import tables
from orderloom.sources.scratch import materialize, new_scratch_path

TRAINING_END = datetime(2024, 7, 1)

_INPUT_COLUMNS = (
    "category",
    "ship_service_level",
    "is_b2b",
    "has_promotion",
    "qty",
    "amount",
)
_NUM_HASHED_FEATURES = 2**12
# Precision of the prior on each coefficient (L2 regularization). It shrinks rare categories toward
# the average, and its effect decreases as the training set grows.
_PRIOR_PRECISION = 4.0


def get_initial_records(records_df: DataFrame) -> DataFrame:
    """Return each order's first valid, finitely priced record and first cancellation time, if any.

    Orders whose initial record is already cancelled are excluded, as there is nothing to predict.
    """
    valid_df = filter_positive(records_df).filter(is_finite(col("qty") * col("amount")))
    initial_df = dedup_earliest(
        strip_text(valid_df, ["order_id"]), ["order_id"], RECORD_SORT_KEYS
    )
    is_cancelled = col("status") == CANCELLED
    cancellations_df = (
        enriched_records(records_df)
        .filter(is_cancelled)
        .groupBy("order_id")
        .agg(F.min("ingestion_ts").alias("cancelled_ts"))
    )
    return (
        enriched_records(initial_df)
        .filter(~is_cancelled)
        .select("order_id", "ingestion_ts", *_INPUT_COLUMNS)
        .join(cancellations_df, "order_id", "left")
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "category": col("category"),
        "service_level": lower("ship_service_level"),
        "business": col("is_b2b").cast("double"),
        "promoted": col("has_promotion").cast("double"),
        "log_qty": rint(log("qty") * 4) / 4,
        "log_amount": rint(log("amount") * 4) / 4,
    }


def _vectorise_features(df: DataFrame) -> DataFrame:
    # Hashing needs no vocabulary, so the model size is fixed and unseen categories can be scored.
    hasher = FeatureHasher(
        inputCols=list(_feature_columns()),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(df)


def train(
    initial_df: DataFrame, model_path: str, until: datetime = TRAINING_END
) -> None:
    """Fit the model on data ingested before `until` and save it to `model_path` (must not exist).

    Cancellations at or after the cutoff are ignored to avoid label leakage.
    """
    cutoff = timestamp_ntz_literal(until)
    train_df = (
        initial_df.filter(col("ingestion_ts") < cutoff)
        .withColumns(_feature_columns())
        .select(
            *_feature_columns(),
            when(col("cancelled_ts") < cutoff, 1).otherwise(0).alias("label")
        )
    )
    # Add one featureless example per class (Laplace smoothing) so the fit is well defined even
    # when the training data has no orders or no cancellations.
    prior_df = initial_df.sparkSession.range(2, numPartitions=1).toDF("label")
    with weighted_cells(
        train_df.unionByName(prior_df, allowMissingColumns=True)
    ) as weighted_df:
        total_weight = weighted_df.agg(F.sum(WEIGHT_COLUMN)).first()[0]
        estimator = LogisticRegression(
            weightCol=WEIGHT_COLUMN,
            regParam=_PRIOR_PRECISION / total_weight,
            standardization=False,
            tol=1e-5,
        )
        estimator.fit(_vectorise_features(weighted_df)).save(model_path)


def score(orders_df: DataFrame, model_path: str) -> DataFrame:
    """Add `risk`, the saved model's predicted cancellation probability, to enriched orders."""
    model = LogisticRegressionModel.load(model_path)
    scored_df = model.transform(
        _vectorise_features(orders_df.withColumns(_feature_columns()))
    )
    return scored_df.select(
        *orders_df.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, until: datetime = TRAINING_END
) -> DataFrame:
    """Train on records before `until` and return the risk and actual outcome of later orders."""
    initial_df = materialize(get_initial_records(tables.order_records(spark, data_dir)))
    model_path = new_scratch_path(spark, "cancellation_model")
    train(initial_df, model_path, until)
    holdout_df = initial_df.filter(col("ingestion_ts") >= timestamp_ntz_literal(until))
    return score(holdout_df, model_path).select(
        "order_id", col("cancelled_ts").isNotNull().alias("cancelled"), "risk"
    )
