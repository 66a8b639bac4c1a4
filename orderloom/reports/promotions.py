"""Reports on promotion code revenue and co-occurrence."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from orderloom.functions.money import sum_money
from orderloom.functions.orders import promotion_codes
from orderloom.operators.components import connected_components
from orderloom.operators.enrich import add_order_day
from orderloom.operators.skew import LookupTable
from orderloom.plans.records import current_orders, read_priced_orders
from orderloom.sources.scratch import materialize


def aggregate_by_promotion_code(orders: DataFrame) -> DataFrame:
    """Aggregate orders by code. `attributed_revenue` splits an order evenly across its codes."""
    return (
        add_order_day(orders.filter("has_promotion"))
        .withColumn("codes", promotion_codes())
        .withColumn("share", try_divide("revenue", F.size("codes")))
        .select(explode("codes").alias("code"), "qty", "revenue", "share", "order_day")
        .groupBy("code")
        .agg(
            count("*").alias("order_count"),
            F.sum("qty").alias("total_units"),
            sum_money("revenue").alias("total_revenue"),
            F.sum("share").alias("attributed_revenue"),
            F.min("order_day").alias("first_day"),
            F.max("order_day").alias("last_day"),
        )
    )


def compare_promotion_revenue(orders: DataFrame) -> DataFrame:
    """Compute mean revenue with and without a promotion, and the difference's standard error."""
    promo_revenue = when(col("has_promotion"), col("revenue"))
    non_promo_revenue = when(~col("has_promotion"), col("revenue"))
    variance = sum(
        try_divide(var_samp(revenue), count(revenue))
        for revenue in (promo_revenue, non_promo_revenue)
    )
    return orders.groupBy("category", "is_b2b").agg(
        count(promo_revenue).alias("promoted_orders"),
        count(non_promo_revenue).alias("plain_orders"),
        avg(promo_revenue).alias("promoted_mean"),
        avg(non_promo_revenue).alias("plain_mean"),
        try_divide(avg(promo_revenue), avg(non_promo_revenue)).alias("revenue_ratio"),
        sqrt(variance).alias("standard_error"),
    )


def build_code_baskets(orders: DataFrame) -> DataFrame:
    """Materialize each distinct non-empty set of `codes` with its order count in `orders`."""
    baskets = (
        orders.filter("has_promotion")
        .groupBy(promotion_codes().alias("codes"))
        .agg(count("*").alias("orders"))
    )
    return materialize(baskets).filter(F.size("codes") > 0)


def group_connected_codes(orders: DataFrame) -> DataFrame:
    """Group codes into connected components, where codes used on the same order are linked.

    An edge from each of an order's codes to its smallest code connects them without generating all
    pairs. Each order is counted only under that smallest code, so it counts once in its group.
    """
    edges = build_code_baskets(orders).select(
        get("codes", 0).alias("least"), explode("codes").alias("code"), "orders"
    )
    components = connected_components(edges.select("least", "code").toDF("a", "b"))
    min_code_orders = when(col("code") == col("least"), col("orders"))
    members = materialize(
        edges.groupBy("code")
        .agg(F.sum(min_code_orders).alias("orders"))
        .join(components.toDF("code", "group_code"), "code", "left")
        .withColumn("group_code", coalesce("group_code", "code"))
    )
    group_totals = members.groupBy("group_code").agg(
        count("*").alias("group_size"), F.sum("orders").alias("group_orders")
    )
    members_with_totals = LookupTable(group_totals, "group_code").join_to(members)
    return members_with_totals.select(
        "code", "group_code", "group_size", "group_orders"
    )


def find_frequent_itemsets(
    orders: DataFrame,
    max_size: int = 4,
    min_orders: int = 5,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Find itemsets of up to `max_size` codes that meet both `min_orders` and `min_support`.

    Support is relative to orders with at least one code. Itemsets grow one code at a time, in
    sorted order, and only codes that were frequent with an itemset's prefix remain candidates. This
    prunes single-use vouchers, even hundreds per order, before any combination is generated.
    MLlib's FP-growth has no size limit and would enumerate every subset of a long, frequent basket.
    """
    baskets = build_code_baskets(orders)
    total_orders = baskets.agg(F.sum("orders")).first()[0] or 0
    min_count = max(min_orders, math.ceil(total_orders * min_support))

    # Each row of `candidates` holds a comma-terminated frequent prefix and the codes after it.
    candidates = baskets.withColumn("prefix", lit(""))
    itemsets_by_size = []
    for size in range(1, max_size + 1):
        extensions = LookupTable(
            _find_frequent_extensions(candidates, min_count), "prefix"
        )
        itemsets_by_size.append(
            extensions.rows.select(
                "prefix", lit(size).alias("set_size"), inline("frequent")
            )
        )
        if size < max_size:
            candidates = _extend_prefixes(extensions.join_to(candidates))
    return reduce(DataFrame.unionByName, itemsets_by_size).select(
        concat("prefix", "code").alias("code_set"),
        "set_size",
        "order_count",
        try_divide("order_count", lit(total_orders)).alias("support"),
    )


def _find_frequent_extensions(candidates: DataFrame, min_count: int) -> DataFrame:
    """Collect each prefix's frequent next codes, bounded by mean basket size / minimum support."""
    return (
        candidates.select("prefix", explode("codes").alias("code"), "orders")
        .groupBy("prefix", "code")
        .agg(F.sum("orders").alias("order_count"))
        .filter(col("order_count") >= min_count)
        .groupBy("prefix")
        .agg(collect_list(struct("code", "order_count")).alias("frequent"))
    )


def _extend_prefixes(candidates: DataFrame) -> DataFrame:
    """Prune infrequent codes, merge identical suffixes and extend each prefix by one code."""
    codes = col("codes")
    frequent_codes = sort_array(array_intersect(codes, "frequent.code"))
    return (
        candidates.groupBy("prefix", frequent_codes.alias("codes"))
        .agg(F.sum("orders").alias("orders"))
        .select("*", posexplode(codes).alias("at", "code"))
        .filter(col("at") + 1 < F.size(codes))
        .select(
            concat("prefix", "code", lit(",")).alias("prefix"),
            F.slice(codes, col("at") + 2, F.size(codes)).alias("codes"),
            "orders",
        )
    )


def promotion_code_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, units and revenue for each promotion code."""
    return aggregate_by_promotion_code(read_priced_orders(spark, data_dir))


def promotion_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order value with and without a promotion, by category and buyer type."""
    return compare_promotion_revenue(read_priced_orders(spark, data_dir))


def promotion_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-occurring codes to identify campaigns and voucher chains."""
    return group_connected_codes(current_orders(spark, data_dir))


def frequent_promotion_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report combinations of up to four codes that are frequently used on the same order."""
    return find_frequent_itemsets(current_orders(spark, data_dir))
