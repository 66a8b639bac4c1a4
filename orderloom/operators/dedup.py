"""Deduplication and top-N selection per key."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, xxhash64

from orderloom import settings
from orderloom.operators.skew import build_hot_key_predicate


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_column`.

    Spark also applies the row number limit before the shuffle (for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so even a hot key shuffles at most `limit`
    rows per task. A subsequent join on the same keys does not reshuffle the result.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = rows.withColumn(rank_column, row_number().over(window))
    return ranked.filter(col(rank_column) <= limit)


def prepend_key_hash(*keys: str) -> list[Column | str]:
    """Prepend a hash of the keys to speed up sorting. Use when no join on the keys follows.

    IDs share long prefixes, which makes the sorter's eight-byte prefix comparison ineffective.
    """
    return [xxhash64(*keys), *keys]


def dedup_latest(
    rows: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the largest `order_by` values."""
    return top_n_per_key(
        rows, keys, [desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def dedup_earliest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the smallest `order_by` values."""
    return top_n_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def dedup_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key, including the null key, with bounded task sizes.

    Triggers an eager count. Large inputs are repartitioned before sorting into as many partitions
    as they need, regardless of the session's split and partition settings. Only hot keys are
    deduplicated before the shuffle, to avoid overloading a single task.
    """

    def deduplicate(subset: DataFrame) -> DataFrame:
        return dedup_earliest(subset, [key], [key])

    spark = rows.sparkSession
    min_partitions = ceil(rows.count() / settings.get_sort_rows_per_task(spark))
    if min_partitions <= 1:
        return deduplicate(rows)
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    is_hot = build_hot_key_predicate(rows, key)
    if is_hot is None:
        return deduplicate(rows.repartition(num_partitions, key))
    non_hot_rows = rows.filter(~is_hot).repartition(num_partitions, key)
    return deduplicate(non_hot_rows).unionByName(deduplicate(rows.filter(is_hot)))
