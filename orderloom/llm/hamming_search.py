"""Exact nearest-neighbour search over 64-bit codes by multi-index hashing (Norouzi et al., 2012).

Each code is split into m segments and indexed by each one. Search step m * r + j looks up segment j
of the query with exactly r bits flipped. Any code not found by step s has a Hamming distance above
s, so a search is complete once the step number reaches its kth smallest distance.

All queries expand their radius together, with one join per radius, and drop out once complete.
"""

from functools import reduce
from itertools import count, pairwise
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.llm import tables
from orderloom.llm.buckets import find_skewed_buckets, with_block_counts
from orderloom.operators.dedup import top_n_per_key
from orderloom.operators.skew import salted_join, spread
from orderloom.sources.scratch import materialize

_BITS = 64
# Each probe costs a shuffled row, while verifying a code takes only a few instructions, so buckets
# are larger than they would be in an in-memory index.
_CODES_PER_BUCKET = 8
_TOP_K_SCHEMA = "array<struct<distance: int, id: long>>"


def sign_code(vector: Column | str) -> Column:
    """Encode a vector as a 64-bit code in which bit i is set if component i is positive.

    For longer vectors, components i, i + 64 and so on are summed. Null and NaN components count
    as 0. Returns null for a null or empty vector.
    """

    def sign_bit(position: Column) -> Column:
        indices = sequence(position, greatest(position, size(vector) - 1), lit(_BITS))
        total = aggregate(
            indices,
            lit(0.0),
            lambda acc, i: acc + zeroifnull(nanvl(get(vector, i), lit(0.0))),
        )
        return call_function("shiftleft", (total > 0).cast("long"), position)

    positions = sequence(lit(0), lit(_BITS - 1))
    zero = lit(0).cast("long")
    code = aggregate(
        positions, zero, lambda acc, position: acc.bitwiseOR(sign_bit(position))
    )
    return when(size(vector) > 0, code)


def find_nearest_codes(
    queries: DataFrame, codes: DataFrame, k: int = 10, block_rows: int = 1024
) -> DataFrame:
    """Return each query's `k` nearest `codes` as `query_id`, `rank`, `neighbour_id`, `distance`.

    Both inputs have an integer `id` and a `code`; other columns are ignored. Rows with a null in
    either column are dropped, and the rest are deduplicated. Ties are broken by ascending id. A
    query present in `codes` matches itself. A query gets fewer than `k` rows only if there are
    fewer than `k` codes.

    Identical queries are searched once. For identical codes, only the `k` smallest ids can appear
    in a result, so only those are indexed. Buckets larger than `block_rows` are split across tasks.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(_distinct_rows(queries))
    entries = materialize(
        top_n_per_key(_distinct_rows(codes), ["code"], ["id"], k).drop("rank")
    )
    n_codes = entries.count()
    segments = _plan_segments(n_codes)
    postings = _explode_segments(entries, "code", segments).select(
        "id", "code", _bucket_key()
    )
    skewed_buckets = find_skewed_buckets(postings, block_rows)
    block = pmod(xxhash64("id"), col("blocks")).cast("int").alias("block")
    index = with_block_counts(postings, skewed_buckets).select(
        "bucket", block, "id", "code"
    )

    empty_top_k = array().cast(_TOP_K_SCHEMA).alias("best")
    active_queries = (
        queries.select(col("code").alias("query"))
        .distinct()
        .select("query", empty_top_k)
    )
    bound = coalesce(
        get("best", min(k, n_codes) - 1).distance, lit(_BITS if n_codes else 0)
    )
    completed_dfs = []
    for radius in count():
        probes = _generate_probes(
            active_queries.withColumn("bound", bound), segments, radius
        )
        probes = with_block_counts(probes, skewed_buckets).withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )
        # Spark estimates the probes' size from the small query table and would broadcast them.
        new_hits = _verify_candidates(
            probes.hint("merge").join(index, ["bucket", "block"]), segments, k
        )
        top_k = F.slice(
            sort_array(concat("best", coalesce("found", empty_top_k))), 1, k
        )
        merged = active_queries.join(new_hits, "query", "left")
        state = materialize(merged.select("query", top_k.alias("best")))
        is_complete = bound < len(segments) * (radius + 1)
        completed_dfs.append(state.filter(is_complete))
        active_queries = state.filter(~is_complete)
        if active_queries.isEmpty():
            break

    results = reduce(DataFrame.unionByName, completed_dfs).withColumnRenamed(
        "query", "code"
    )
    return (
        salted_join(queries, results, "code", "id")
        .select(col("id").alias("query_id"), posexplode("best").alias("place", "hit"))
        .select("query_id", col("place") + 1, "hit.id", "hit.distance")
        .toDF("query_id", "rank", "neighbour_id", "distance")
    )


def _distinct_rows(df: DataFrame) -> DataFrame:
    return (
        df.select(col("id").cast("long"), col("code").cast("long")).dropna().distinct()
    )


def _plan_segments(n_codes: int) -> list[tuple[int, int]]:
    """Return the bit offset and width of each segment for an index of `n_codes` codes."""
    n_segments = max(2, round(_BITS / log2(max(n_codes / _CODES_PER_BUCKET, 16))))
    boundaries = (_BITS * i // n_segments for i in range(n_segments + 1))
    return [(low, high - low) for low, high in pairwise(boundaries)]


def _extract_bits(code: Column | str, offset: int, width: int) -> Column:
    return shiftrightunsigned(code, offset).bitwiseAND(2**width - 1)


def _explode_segments(
    df: DataFrame, code_col: str, segments: list[tuple[int, int]]
) -> DataFrame:
    """Explode each code into one row per `segment`, with its `width` and `value`."""
    segment_structs = (
        struct(
            lit(segment_idx).alias("segment"),
            lit(width).alias("width"),
            _extract_bits(code_col, offset, width).alias("value"),
        )
        for segment_idx, (offset, width) in enumerate(segments)
    )
    return df.select("*", inline(array(*segment_structs)))


def _bucket_key() -> Column:
    return (col("value") * _BITS + col("segment")).alias("bucket")


def _generate_probes(
    active_queries: DataFrame, segments: list[tuple[int, int]], radius: int
) -> DataFrame:
    """Return the buckets exactly `radius` bits from each query segment, for steps up to `bound`."""
    steps = (
        _explode_segments(active_queries.select("query", "bound"), "query", segments)
        .withColumns({"step": len(segments) * radius + col("segment"), "bit": lit(-1)})
        .filter((col("step") <= col("bound")) & (col("width") >= radius))
    )
    probes = spread(steps, "query", "segment") if radius > 1 else steps
    for remaining_flips in range(radius, 0, -1):
        higher_bit = explode(sequence(col("bit") + 1, col("width") - remaining_flips))
        flip_mask = call_function("shiftleft", lit(1).cast("long"), col("bit"))
        probes = probes.withColumn("bit", higher_bit)
        probes = probes.withColumn("value", col("value").bitwiseXOR(flip_mask))
    return probes.select("query", "bound", "step", _bucket_key())


def _verify_candidates(
    candidates: DataFrame, segments: list[tuple[int, int]], k: int
) -> DataFrame:
    """Collect each query's top `k` new hits into `found`.

    To avoid duplicates, a code is counted only at the first step that matches it.
    """
    diff_bits = col("query").bitwiseXOR(col("code"))
    matching_steps = (
        len(segments) * bit_count(_extract_bits(diff_bits, *segment)) + segment_idx
        for segment_idx, segment in enumerate(segments)
    )
    hits = (
        candidates.withColumn("distance", bit_count(diff_bits))
        .filter(
            (col("distance") <= col("bound")) & (least(*matching_steps) == col("step"))
        )
        .select("query", "distance", "id")
    )
    top_k = top_n_per_key(hits, ["query"], ["distance", "id"], k)
    return top_k.groupBy("query").agg(
        collect_list(struct("distance", "id")).alias("found")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours by sign code for each vector whose id is a multiple of 50."""
    vectors = tables.read_embeddings(spark, data_dir)
    codes = materialize(
        vectors.select("vec_id", sign_code("embedding")).toDF("id", "code")
    )
    return find_nearest_codes(codes.filter(col("id") % 50 == 0), codes)
