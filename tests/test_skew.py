"""Tests that skew-handling operators match their brute-force equivalents."""

from collections import Counter
from fractions import Fraction
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from orderloom.operators.components import connected_components
from orderloom.operators.ranking import quantile, value_distribution
from orderloom.operators.sequences import collapse_runs
from orderloom.operators.skew import (
    SLICE_COLUMN,
    LookupTable,
    build_hot_key_predicate,
    repartition_by_slice,
    assign_range_slices,
    salted_join,
)
from orderloom.sources.scratch import materialize_with_size
from tests.support import LARGE_DATA_SETTINGS, assert_rows, configured, make_df


@pytest.fixture(autouse=True)
def planned_as_if_large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


def test_hot_key_predicate_matches_only_frequent_non_null_keys(spark):
    df = make_df(spark, [("hot",)] * 8 + [("cold",)] * 7 + [(None,)] * 9, "key string")
    assert_rows(
        df.filter(~build_hot_key_predicate(df, "key")).distinct(), [("cold",), (None,)]
    )
    assert build_hot_key_predicate(df.distinct(), "key") is None


def test_hot_key_slices_are_balanced_with_tied_timestamps(spark):
    df = spark.range(20_000).select(lit("hot").alias("key"), lit(0).alias("time"), "id")
    sizes = (
        assign_range_slices(df, ["key", "time", "id"])
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    )
    assert len(sizes) == 5
    assert max(size for _, size in sizes) < 6_000


def test_window_over_slices_uses_one_partition_per_slice(spark):
    sliced_df = repartition_by_slice(assign_range_slices(spark.range(1_000), ["id"]))
    windowed_df = sliced_df.withColumn(
        "first", F.min("id").over(Window.partitionBy(SLICE_COLUMN))
    )
    slice_partitions = (
        windowed_df.select("first", spark_partition_id()).distinct().collect()
    )
    assert sorted(partition_id for _, partition_id in slice_partitions) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_lookup_size_is_measured_before_compression(spark):
    _, size = materialize_with_size(
        spark.range(10_000).select(lit("x" * 1_000).alias("text"))
    )
    assert size >= 10_000 * 1_000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, how):
    keys = ["hot"] * 20 + ["hot, unknown"] * 20 + ["cold", "cold, unknown", None]
    df = make_df(spark, enumerate(keys), "id long, key string")
    lookup_df = make_df(
        spark, [("hot", 1), ("cold", 2), ("unused", 3)], "key string, value long"
    )
    assert_rows(
        LookupTable(lookup_df, "key").join_to(df, how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_hot_keys_are_detected_by_relative_frequency(spark):
    key = when(col("id") < 60_000, col("id") % 6_000).otherwise(col("id") % 300)
    df = spark.range(120_000).select(key.alias("key"))
    assert_rows(
        df.filter(build_hot_key_predicate(df, "key")).distinct(), zip(range(300))
    )


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark):
    left_df = spark.range(3_000).select("id", least("id", lit(5)).alias("key"))
    right_df = make_df(
        spark, [(5, "x"), (5, "y"), (1, "z"), (9, "unused")], "key long, value string"
    )
    joined_df = salted_join(left_df, right_df, "key", "id")
    assert_rows(joined_df, left_df.join(right_df, "key").collect())
    assert (
        joined_df.filter("id > 5").select(spark_partition_id()).distinct().count() > 1
    )


@pytest.mark.parametrize("change_rate", [0.0, 0.01, 0.5])
def test_runs_are_merged_across_slice_boundaries(spark, change_rate):
    rng, events, expected = Random(0), [], []
    for key, length in {"a": 1, "b": 400, "c": 3, "d": 90}.items():
        states = [None]
        while len(states) < length:
            should_resample = rng.random() < change_rate
            states.append(
                rng.choice([None, "x", "y"]) if should_resample else states[-1]
            )
        events += [(key, time, state) for time, state in enumerate(states)]
        runs = [
            next(run) for _, run in groupby(enumerate(states), lambda event: event[1])
        ]
        for run_no, (run, next_run) in enumerate(zip(runs, [*runs[1:], None]), 1):
            expected.append((key, *run, run_no, next_run))

    duplicates = rng.choices(events, k=50)
    df = make_df(spark, events + duplicates, "key string, time long, state string")
    with configured(spark, {"spark.sql.shuffle.partitions": 16}):
        assert_rows(collapse_runs(df, "key", ["time"], ["state"]), expected)


def test_quantiles_are_exact(spark):
    rng = Random(0)
    groups = {
        size: sorted(rng.choices(range(60), k=size)) for size in (1, 2, 10, 11, 700)
    }
    pairs = [(size, value) for size, values in groups.items() for value in values]
    df = make_df(spark, pairs, "size long, value long")
    distribution_df = value_distribution(df, ["size"], "value")
    decile_exprs = [quantile("value", Fraction(decile, 10)) for decile in (1, 5, 9)]
    assert_rows(
        distribution_df.groupBy("size").agg(*decile_exprs),
        [
            (size, *(values[(size * decile + 9) // 10 - 1] for decile in (1, 5, 9)))
            for size, values in groups.items()
        ],
    )


def test_connected_components_on_long_chain_star_and_pairs(spark):
    chain = [f"c{i}" for i in Random(0).sample(range(10**6), 400)]
    star = ["🎈", *(f"\N{FULLWIDTH TILDE}{i}" for i in range(300))]
    pairs = [[f"p{i}", f"q{i}"] for i in range(50)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *map(tuple, pairs),
    ]
    edges_df = make_df(
        spark, [*edges, ("q1", "p1"), ("alone", "alone")], "a string, b string"
    )
    assert Counter(map(tuple, connected_components(edges_df).collect())) == Counter(
        (node, min(nodes)) for nodes in (chain, star, *pairs) for node in nodes
    )
