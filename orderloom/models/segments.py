"""K-means segmentation of orders by quantity and unit price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log, rint, stddev_pop, when

from orderloom.models.training import WEIGHT_COLUMN, weighted_cells
from orderloom.plans.records import read_priced_orders
from orderloom.sources.scratch import materialize

_SCORE_COLUMNS = {"qty_score": "qty", "amount_score": "amount"}
# Centroids are fitted on features quantised to this many steps per standard deviation.
_GRID_STEPS = 50


def segment_orders(
    orders: DataFrame, num_segments: int = 6, num_runs: int = 2
) -> DataFrame:
    """Return each order's quantity and price scores and the `segment` of the nearest centroid.

    A score is the log-transformed feature scaled to unit standard deviation. K-means can converge
    to a poor local optimum, so the best of `num_runs` seeded fits is used.
    """
    log_features = materialize(
        orders.select(
            "order_id",
            *(log(column).alias(name) for name, column in _SCORE_COLUMNS.items())
        )
    )
    # Floating-point error can give a constant column a non-zero standard deviation.
    stddev_exprs = (
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in _SCORE_COLUMNS
    )
    count, *stddevs = log_features.agg(F.count("*"), *stddev_exprs).first()
    scores = log_features.withColumns(
        {
            name: col(name) / (stddev or 1.0)
            for name, stddev in zip(_SCORE_COLUMNS, stddevs)
        }
    )
    if not count:
        return scores.withColumn("segment", lit(0))

    feature_vector = array_to_vector(array(*_SCORE_COLUMNS))
    quantised = [
        (rint(col(name) * _GRID_STEPS) / _GRID_STEPS).alias(name)
        for name in _SCORE_COLUMNS
    ]
    # The block solver, which Spark would choose, fails if there are fewer points than clusters.
    k_means = KMeans(
        k=num_segments,
        weightCol=WEIGHT_COLUMN,
        predictionCol="segment",
        maxIter=100,
        tol=0.005,
        solver="row",
    )
    with weighted_cells(scores.select(*quantised)) as cells:
        training_data = cells.withColumn("features", feature_vector)
        models = [k_means.setSeed(seed).fit(training_data) for seed in range(num_runs)]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scores.withColumn("features", feature_vector)).drop(
        "features"
    )


def order_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current orders into six segments by quantity and unit price."""
    return segment_orders(read_priced_orders(spark, data_dir))
