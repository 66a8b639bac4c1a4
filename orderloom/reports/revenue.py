"""Revenue breakdowns and rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    lit,
    try_divide,
    when,
)

from orderloom.functions.money import (
    digit_groups,
    from_digit_groups,
    is_negative,
    sum_money,
)
from orderloom.functions.numbers import is_finite
from orderloom.functions.orders import CANCELLED, RETURNED
from orderloom.operators.dedup import top_n_per_key
from orderloom.operators.ranking import running_totals
from orderloom.operators.summary import combined_totals, monthly_summary, order_totals
from orderloom.plans.records import (
    read_priced_orders,
    get_latest_valid_with_last_record,
)
from orderloom.schemas import FLAGS, PERIOD, SUMMARY, SUMMARY_KEY
from orderloom.sources import tables
from orderloom.sources.scratch import materialize

# An order gets the first class whose threshold exceeds the cumulative revenue percentage before it.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def roll_up(summary: DataFrame) -> DataFrame:
    """Add category-year subtotals, category subtotals and a grand total to a monthly summary."""
    level = (
        when(grouping("category") == 1, "total")
        .when(grouping("order_year") == 1, "category")
        .when(grouping("order_month") == 1, "year")
        .otherwise("month")
    )
    totals = summary.rollup(*SUMMARY_KEY).agg(level.alias("level"), *combined_totals())
    return totals.select("level", *SUMMARY.names)


def flag_cube(orders: DataFrame) -> DataFrame:
    """Aggregate each year's orders by every subset of the three flags; null means either value."""
    base_totals = orders.groupBy("order_year", *FLAGS).agg(*order_totals())
    subsets = [[]]
    for flag in FLAGS:
        subsets += [[*subset, flag] for subset in subsets]
    cube = base_totals.groupingSets(
        [["order_year", *subset] for subset in subsets], "order_year", *FLAGS
    ).agg(*combined_totals())
    yearly_total = F.max("total_orders").over(Window.partitionBy("order_year"))
    return cube.withColumns(
        {
            "mean_revenue": col("total_revenue") / col("total_orders"),
            "order_share": col("total_orders") / yearly_total,
        }
    )


def rank_categories(summary: DataFrame, top: int) -> DataFrame:
    """Return the `top` categories by revenue for each non-null month, with their revenue share."""
    category_revenue = materialize(summary.select(*SUMMARY_KEY, "total_revenue"))
    monthly_revenue = category_revenue.groupBy(*PERIOD).agg(
        sum_money("total_revenue").alias("month_revenue")
    )
    top_categories = top_n_per_key(
        category_revenue,
        PERIOD,
        [desc("total_revenue"), "category"],
        top,
        "revenue_rank",
    )
    return top_categories.join(monthly_revenue, list(PERIOD)).select(
        *PERIOD,
        "revenue_rank",
        "category",
        "total_revenue",
        try_divide("total_revenue", "month_revenue").alias("revenue_share"),
    )


def rank_orders(orders: DataFrame, top: int) -> DataFrame:
    """Return the `top` orders by revenue in each category."""
    sort_keys = [desc("revenue"), "order_id"]
    return top_n_per_key(orders, ["category"], sort_keys, top, "revenue_rank").select(
        "category", "revenue_rank", "order_id", "status", "qty", "amount", "revenue"
    )


def split_net_revenue(records: DataFrame) -> DataFrame:
    """Split each month's revenue by final order status: cancelled, returned or neither."""
    revenue = col("revenue")
    is_cancelled = col("last_status") == CANCELLED
    is_returned = col("last_status") == RETURNED
    return (
        get_latest_valid_with_last_record(records)
        .filter(is_finite(revenue))
        .groupBy(*SUMMARY_KEY)
        .agg(
            count("*").alias("total_orders"),
            count_if(is_cancelled).alias("cancelled_orders"),
            count_if(is_returned).alias("returned_orders"),
            sum_money(revenue).alias("gross_revenue"),
            sum_money(when(is_cancelled, revenue)).alias("cancelled_revenue"),
            sum_money(when(is_returned, revenue)).alias("returned_revenue"),
            sum_money(when(~is_cancelled & ~is_returned, revenue)).alias("net_revenue"),
        )
    )


def classify_abc(orders: DataFrame) -> DataFrame:
    """Rank orders by revenue and assign ABC classes by the revenue share of higher-ranked orders.

    Cents are summed in as many digit groups as the largest revenue needs, so the classification is
    exact for any finite amounts. Any realistic amount fits in a single group.
    """
    revenue = col("revenue")
    running = col("running")
    overall = col("overall")
    orders = materialize(orders.select("order_id", revenue))
    groups = digit_groups(revenue, largest=orders.agg(F.max(revenue)).first()[0] or 0)
    cents = {f"cents_{index}": group for index, group in enumerate(groups)}
    ranked = running_totals(
        orders, [], [revenue.desc(), "order_id"], {"orders": lit(1)} | cents
    )
    cumulative_revenue = from_digit_groups([running[name] for name in cents])

    def is_prior_share_below(percent: int) -> Column:
        return is_negative(
            [
                (running[name] - group) * 100 - overall[name] * percent
                for name, group in cents.items()
            ]
        )

    class_cases = (
        when(is_prior_share_below(percent), label)
        for label, percent in ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "order_id",
        revenue,
        running["orders"].alias("revenue_rank"),
        cumulative_revenue.alias("cumulative_revenue"),
        coalesce(*class_cases, lit("C")).alias("abc_class"),
    )


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly summary with subtotals and a grand total."""
    return roll_up(monthly_summary(read_priced_orders(spark, data_dir)))


def order_flag_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly order totals for every combination of the B2B, express and promotion flags."""
    return flag_cube(read_priced_orders(spark, data_dir))


def top_categories_per_month(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Report the `top` categories by revenue in each month."""
    return rank_categories(monthly_summary(read_priced_orders(spark, data_dir)), top)


def top_orders_per_category(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Report the `top` orders by revenue in each category."""
    return rank_orders(read_priced_orders(spark, data_dir), top)


def net_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue net of cancellations and returns, which `monthly_summary` includes."""
    return split_net_revenue(tables.order_records(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis on the current orders."""
    return classify_abc(read_priced_orders(spark, data_dir))
