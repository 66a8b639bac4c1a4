"""Monthly and daily time series of orders and revenue.

All windows run over monthly or daily aggregates, so their size is bounded by the date range.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from orderloom.functions.dates import explode_date_range
from orderloom.functions.money import sum_money
from orderloom.operators.enrich import add_order_day
from orderloom.operators.skew import spread
from orderloom.operators.summary import monthly_summary
from orderloom.plans.records import current_orders, read_priced_orders
from orderloom.schemas import SUMMARY_KEY

# Default reporting period for the daily series.
FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2024, 12, 31)

TRAILING_DAYS = (7, 28)


def compute_period_growth(summary: DataFrame) -> DataFrame:
    """Compute YTD revenue and month-over-month and year-over-year ratios, dropping undated rows."""
    revenue = col("total_revenue")
    month_number = col("order_year") * 12 + col("order_month")
    month_window = Window.partitionBy("category").orderBy("month_number")
    ytd_window = Window.partitionBy("category", "order_year").orderBy("order_month")

    def growth_ratio(lag_months: int) -> Column:
        prior_revenue = F.max(revenue).over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return try_divide(revenue, prior_revenue)

    return (
        summary.withColumn("month_number", month_number)
        .withColumns({"month_ratio": growth_ratio(1), "year_ratio": growth_ratio(12)})
        .dropna(subset="month_number")
        .withColumn("ytd_revenue", sum_money(revenue, over=ytd_window))
        .select(*SUMMARY_KEY, revenue, "ytd_revenue", "month_ratio", "year_ratio")
    )


def build_daily_revenue_series(
    orders: DataFrame, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return gap-filled daily revenue and trailing totals for each category sold in the period."""
    day = col("order_day")
    lookback_start = lit(first - timedelta(days=max(TRAILING_DAYS) - 1))
    day_window = Window.partitionBy("category").orderBy(day)
    sold_in_period = F.max(day.between(first, last)).over(
        Window.partitionBy("category")
    )
    daily_totals = (
        add_order_day(orders)
        .groupBy("category", day)
        .agg(F.count("*").alias("order_count"), sum_money("revenue").alias("revenue"))
        .transform(spread, "category")
        .withColumn("sold_in_period", sold_in_period)
        .filter(col("sold_in_period") & day.between(lookback_start, last))
    )
    # Fill gaps by expanding each day with sales into the dates up to the next day with sales.
    fill_from = when(row_number().over(day_window) == 1, lookback_start).otherwise(day)
    fill_to = coalesce(date_sub(lead(day).over(day_window), 1), lit(last))
    has_sales = col("filled_day") == day
    gap_filled = (
        daily_totals.withColumn("days", sequence(fill_from, fill_to))
        .withColumn("filled_day", explode("days"))
        .select(
            "category",
            col("filled_day").alias("order_day"),
            when(has_sales, col("order_count")).otherwise(0).alias("order_count"),
            when(has_sales, col("revenue")).otherwise(0.0).alias("revenue"),
        )
    )
    trailing_totals = {
        f"revenue_{days}d": sum_money(
            "revenue", over=day_window.rowsBetween(1 - days, 0)
        )
        for days in TRAILING_DAYS
    }
    return gap_filled.withColumns(trailing_totals).filter(day >= first)


def flag_anomalous_days(
    orders: DataFrame,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    baseline_days: int = 28,
    z_threshold: int = 3,
) -> DataFrame:
    """Flag daily order counts over `z_threshold` standard deviations from the prior days' mean."""
    daily_counts = add_order_day(orders).groupBy("order_day").count()
    age = col("age")
    count = col("count").cast("decimal(15,0)")
    # Each count contributes to its own day (age 0) and to the baselines of the following days.
    rolling_sums = (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add("order_day", age).alias("order_day"))
        .agg(
            F.sum(when(age == 0, col("count"))).alias("order_count"),
            F.sum(when(age > 0, count)).alias("total"),
            F.sum(when(age > 0, count * count)).alias("squares"),
        )
    )
    date_spine = orders.sparkSession.range(1, numPartitions=1).select(
        explode_date_range(first, last).alias("order_day")
    )
    # Square both sides and multiply out the denominators to keep the comparison exact.
    n, total = baseline_days, col("total")
    scaled_dev = col("order_count") * n - total
    scaled_var = col("squares") * n - total * total
    return (
        date_spine.join(rolling_sums, "order_day", "left")
        .fillna(0)
        .select(
            "order_day",
            "order_count",
            (total.cast("double") / n).alias("baseline_mean"),
            sqrt(scaled_var.cast("double") / (n * (n - 1))).alias("baseline_sd"),
            (
                scaled_dev * scaled_dev * (n - 1) > scaled_var * (z_threshold**2 * n)
            ).alias("is_anomaly"),
        )
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue, year-to-date revenue and growth per category."""
    return compute_period_growth(monthly_summary(read_priced_orders(spark, data_dir)))


def daily_revenue_trend(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Report gap-filled daily revenue per category, with trailing 7-day and 28-day totals."""
    return build_daily_revenue_series(read_priced_orders(spark, data_dir), first, last)


def daily_order_anomalies(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Flag days with unusually high or low order counts, such as sale days or gaps in the feed."""
    return flag_anomalous_days(current_orders(spark, data_dir), first, last)
