"""Cluster misspelled category labels that title-casing does not merge."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    min_by,
    sequence,
    sha2,
    struct,
    substr,
)

from orderloom.operators.components import connected_components
from orderloom.operators.skew import LookupTable
from orderloom.plans.records import current_orders
from orderloom.sources.scratch import materialize


def find_single_edit_pairs(labels: DataFrame, min_length: int) -> DataFrame:
    """Return edges connecting `label` values that differ by one insertion, deletion or substitution.

    Matching is case-insensitive. Each label yields one pattern per position where a wildcard can be
    substituted or inserted, and two labels are within edit distance 1 if and only if they share a
    pattern. Labels sharing a pattern are all neighbours, so linking each to the minimum label keeps
    them connected without generating all pairs. The alphabet size bounds the labels per pattern.
    """
    text = col("text")
    prefix_length = col("kept")
    skip_length = col("skipped")
    remaining_text = concat(
        left(text, prefix_length), substr(text, prefix_length + skip_length + 1)
    )
    return (
        labels.filter(length("label") >= min_length)
        .select(
            "label", lower("label").alias("text"), explode(lit([0, 1])).alias("skipped")
        )
        .withColumn("kept", explode(sequence(lit(0), length(text) - skip_length)))
        .select("label", prefix_length, sha2(remaining_text, 256).alias("rest"))
        .select(
            F.min("label").over(Window.partitionBy("kept", "rest")).alias("a"),
            col("label").alias("b"),
        )
    )


def cluster_categories(orders: DataFrame, min_length: int = 4) -> DataFrame:
    """Cluster categories linked by chains of single edits; the most frequent label is `canonical`.

    Labels shorter than `min_length` are not merged, as one edit can turn them into other real words.
    """
    counts = materialize(
        orders.groupBy("category").agg(count("*").alias("order_count"))
    )
    counts = counts.filter(col("category") != "")
    edges = find_single_edit_pairs(
        counts.select(col("category").alias("label")), min_length
    )
    components = connected_components(edges).toDF("category", "cluster")
    members = counts.join(components, "category", "left").withColumn(
        "cluster", coalesce("cluster", "category")
    )
    clusters = members.groupBy("cluster").agg(
        min_by("category", struct(-col("order_count"), "category")).alias("canonical"),
        count("*").alias("cluster_labels"),
        F.sum("order_count").alias("cluster_orders"),
    )
    return LookupTable(clusters, "cluster").join_to(members).drop("cluster")


def category_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical label for each cluster of similar categories in the current orders."""
    return cluster_categories(current_orders(spark, data_dir))
