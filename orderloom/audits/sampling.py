"""Stratified sampling of staged orders for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, xxhash64

from orderloom.operators.dedup import top_n_per_key
from orderloom.plans.records import read_priced_orders

SAMPLE_SIZE = 25


def sample_by_category(
    orders: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to `size` orders per category; `weight` is how many orders each row represents.

    The orders with the lowest seeded ID hashes are selected, so the sample is deterministic
    regardless of row order, partitioning or task retries.
    """
    sample_hash = xxhash64(lit(seed), "order_id")
    sampled_orders = top_n_per_key(
        orders, ["category"], [sample_hash, "order_id"], size
    )
    strata = orders.groupBy("category").agg(count("*").alias("category_orders"))
    weight = col("category_orders") / least("category_orders", lit(size))
    return sampled_orders.join(strata, "category").select(
        "order_id", "category", "revenue", "category_orders", weight.alias("weight")
    )


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of up to `size` current orders per category."""
    return sample_by_category(read_priced_orders(spark, data_dir), size, seed)
