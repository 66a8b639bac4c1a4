"""Skew-resistant joins and partitioning for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from orderloom import settings
from orderloom.sources.scratch import materialize, materialize_with_size

SLICE_COLUMN = "_slice"

# Minimum fraction of rows for a hot key. One shuffle partition's share is used if it is smaller.
_HOT_KEY_MIN_FRACTION = 1 / 1000
# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100


def build_hot_key_predicate(rows: DataFrame, key: str) -> Column | None:
    """Return a predicate that matches hot keys and is never null, or None if no key is hot.

    Each hot key holds a minimum fraction of the rows, so there are at most 1,000 of them, or one
    per shuffle partition if that is more. They are estimated from a sample and only determine the
    join strategy for a row, so a poor estimate affects performance but never correctness.
    """
    threshold = settings.get_hot_key_threshold(rows.sparkSession)
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    key_hash = xxhash64(col(key).try_cast(rows.schema[key].dataType)).alias("hash")
    counts = (
        rows.select(key)
        .sample(sample_fraction, seed=0)
        .dropna()
        .groupBy(key_hash)
        .count()
    )
    min_share = min(
        _HOT_KEY_MIN_FRACTION, 1 / settings.get_shuffle_partitions(rows.sparkSession)
    )
    min_count = greatest(
        lit(threshold * sample_fraction),
        counts.agg(F.sum("count") * min_share).scalar(),
    )
    hot_keys = counts.filter(col("count") >= min_count).collect()
    if not hot_keys:
        return None
    return col(key).isNotNull() & key_hash.isin([row.hash for row in hot_keys])


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its measured size allows."""
    materialized, size = materialize_with_size(rows)
    return (
        broadcast(materialized)
        if size <= settings.get_broadcast_threshold(rows.sparkSession)
        else materialized
    )


class LookupTable:
    """A lookup table with at most one row per `key`, materialized once for reuse in joins."""

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        self.rows, size = materialize_with_size(rows)
        self._is_small = size <= settings.get_broadcast_threshold(rows.sparkSession)

    def join_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to the lookup (`inner`, `left`, `semi` or `anti`) without shuffling hot keys.

        The whole lookup is broadcast if its measured size allows. Otherwise only the entries for
        the bounded set of hot keys are broadcast, and the remaining rows use a shuffle join.
        """
        if self._is_small:
            return rows.join(broadcast(self.rows), self.key, how)
        is_hot = build_hot_key_predicate(rows, self.key)
        if is_hot is None:
            return rows.join(self.rows, self.key, how)
        non_hot_joined = rows.filter(~is_hot).join(self.rows, self.key, how)
        hot_joined = rows.filter(is_hot).join(
            broadcast(self.rows.filter(is_hot)), self.key, how
        )
        return non_hot_joined.unionByName(hot_joined)


def salted_join(
    rows: DataFrame, other: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Run a salted inner join. Only `rows` may be skewed, but both sides may be large.

    The join is on the key plus a salt. Rows of `other` are replicated only for the salts that occur
    with their key, so a hot key is spread across all tasks without inflating rare keys.
    """
    salt = pmod(xxhash64(salt_by), settings.get_shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn("_salt", salt)
    replicated = salted.select(key, "_salt").distinct().join(other, key)
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def assign_range_slices(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by `order_by` into evenly sized slices, numbered in `SLICE_COLUMN`.

    Range boundaries are sampled and can differ between evaluations, so the result is materialized.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition the output of `assign_range_slices` for per-slice window functions.

    Hash partitioning by slice ID would give some tasks several slices and leave a third idle.
    """
    return sliced.repartitionById(max(len(sliced.inputFiles()), 1), SLICE_COLUMN)


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before a fan-out, since Spark would otherwise size tasks by the smaller input."""
    return rows.repartition(settings.get_shuffle_partitions(rows.sparkSession), *keys)
