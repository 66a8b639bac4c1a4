"""Split oversized hash buckets into blocks to mitigate data skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count

from orderloom.operators.skew import broadcast_if_small

# Expected number of sampled rows per block of a bucket.
_SAMPLES_PER_BLOCK = 32


def find_skewed_buckets(df: DataFrame, rows_per_block: int) -> DataFrame:
    """Return each `bucket` above roughly `rows_per_block` rows and the number of `blocks` it needs.

    Sizes are estimated from a sample. They only affect how work is distributed, so a poor estimate
    can hurt performance but never changes the result.
    """
    fraction = min(1.0, _SAMPLES_PER_BLOCK / rows_per_block)
    num_blocks = (
        ceil(count("*") / (fraction * rows_per_block)).cast("int").alias("blocks")
    )
    block_counts = (
        df.select("bucket").sample(fraction, seed=0).groupBy("bucket").agg(num_blocks)
    )
    return broadcast_if_small(block_counts.filter(col("blocks") > 1))


def with_block_counts(df: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Add a `blocks` column with the number of blocks that each row's `bucket` is split into."""
    return df.join(skewed_buckets, "bucket", "left").fillna({"blocks": 1})
