"""Monthly demand forecasts and price elasticity per category."""

import math
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    floor,
    greatest,
    inline,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    sin,
    struct,
    when,
    zeroifnull,
)

from orderloom.functions.dates import Month
from orderloom.plans.records import current_orders, read_priced_orders
from orderloom.sources.scratch import materialize

LAST_OBSERVED_MONTH = (2024, 9)

_RADIANS_PER_MONTH = math.tau / 12
# Scale of the zero-centred prior on log year-over-year growth.
_GROWTH_PRIOR_SCALE = 0.5
# Scale of the prior on the seasonal amplitude of a category's share.
_SEASONALITY_PRIOR_SCALE = 0.25


def forecast_demand(
    orders: DataFrame,
    last_known: Month = LAST_OBSERVED_MONTH,
    horizon: int = 3,
    half_life: float = 24,
) -> DataFrame:
    """Forecast order counts for the `horizon` months after the (year, month) `last_known`.

    Total volume is forecast as the same month of the previous year times year-over-year growth,
    then allocated to categories by their seasonally varying shares. Growth, shares and seasonality
    are fitted on the full history, with exponentially decaying weights that halve every
    `half_life` months. Orders after `last_known` contribute only to `actual_orders`.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("the horizon must be one to twelve months")
    origin = last_known[0] * 12 + last_known[1]
    step, count = col("step"), col("count")
    counts = materialize(
        orders.groupBy(
            "category",
            (col("order_year") * 12 + col("order_month") - origin).alias("step"),
        ).count()
    )
    # `step` is the month offset from `last_known`, so this collects only one row per month.
    monthly_totals = dict(
        sorted(counts.filter(step <= 0).groupBy(step).agg(F.sum(count)).collect())
    )
    decayed_totals = {
        month: total * 2 ** (month / half_life)
        for month, total in monthly_totals.items()
    }
    decayed_count = when(step <= 0, count * F.pow(2, step / half_life))

    baseline = F.sum(when(step.between(-11, 0), count)) / 12
    monthly_forecasts = []
    for months_ahead in range(1, horizon + 1):
        volume = monthly_totals.get(months_ahead - 12, 0) * _estimate_yearly_growth(
            monthly_totals, half_life
        )
        mean = (
            _forecast_category_share(decayed_count, decayed_totals, months_ahead)
            * volume
            if volume
            else baseline
        )
        # Approximate the Poisson median, which minimises the expected absolute error.
        forecast = floor(mean + 1 / 3).cast("double")
        year, month = divmod(origin + months_ahead - 1, 12)
        monthly_forecasts.append(
            struct(
                lit(year).alias("order_year"),
                lit(month + 1).alias("order_month"),
                zeroifnull(F.sum(when(step == months_ahead, count))).alias(
                    "actual_orders"
                ),
                baseline.alias("baseline_orders"),
                forecast.alias("forecast_orders"),
            )
        )
    return (
        counts.groupBy("category")
        .agg(array(*monthly_forecasts).alias("months"))
        .select("category", inline("months"))
        .dropna(subset="baseline_orders")
    )


def _forecast_category_share(
    observed_count: Column, totals: dict[int, float], months_ahead: int
) -> Column:
    """Build an aggregate for a category's expected share of all orders at step `months_ahead`.

    Seasonality is fitted by ridge regression on cosine and sine terms, so it stays nearly flat for
    small categories, whose counts are mostly noise.
    """
    share = F.sum(observed_count) / sum(totals.values())
    seasonal_effect = lit(0.0)
    for spark_fn, math_fn in ((cos, math.cos), (sin, math.sin)):
        basis = {
            step: math_fn(step * _RADIANS_PER_MONTH) for step in (*totals, months_ahead)
        }
        observed = F.sum(observed_count * spark_fn(col("step") * _RADIANS_PER_MONTH))
        expected = share * sum(totals[step] * basis[step] for step in totals)
        weight = share * sum(totals[step] * basis[step] ** 2 for step in totals)
        seasonal_effect += (
            (observed - expected)
            / (weight + _SEASONALITY_PRIOR_SCALE**-2)
            * basis[months_ahead]
        )
    # Round off floating-point noise that depends on the order of summation.
    return F.round(share * greatest(1 + seasonal_effect, lit(0.0)), 11)


def _estimate_yearly_growth(monthly_totals: dict[int, int], half_life: float) -> float:
    """Estimate the year-over-year growth factor, or return 1 if no month has a prior-year total.

    Months are weighted by recency and precision; a low total weight shrinks the estimate towards 1.
    Outliers far from the weighted median are down-weighted, because the months in which a feed
    started do not reflect demand.
    """
    weighted_log_ratios = sorted(
        (
            math.log(current / previous),
            2 ** (step / half_life) / (1 / current + 1 / previous),
        )
        for step, current in monthly_totals.items()
        if (previous := monthly_totals.get(step - 12))
    )
    if not weighted_log_ratios:
        return 1.0
    cumulative_weights = list(accumulate(weight for _, weight in weighted_log_ratios))
    median, _ = weighted_log_ratios[
        bisect_left(cumulative_weights, cumulative_weights[-1] / 2)
    ]
    weighted_sum = 0.0
    precision = _GROWTH_PRIOR_SCALE**-2
    for log_ratio, weight in weighted_log_ratios:
        robust_weight = weight / (1 + ((log_ratio - median) / _GROWTH_PRIOR_SCALE) ** 4)
        weighted_sum = weighted_sum + robust_weight * log_ratio
        precision = precision + robust_weight
    return math.exp(weighted_sum / precision)


def fit_elasticity(orders: DataFrame, min_orders: int = 30) -> DataFrame:
    """Regress log quantity on log price for each category and buyer type in which both vary."""
    log_columns = log("qty"), log("amount")
    has_variance = (F.min("qty") < F.max("qty")) & (F.min("amount") < F.max("amount"))
    return (
        orders.groupBy("category", "is_b2b")
        .agg(
            F.count("*").alias("order_count"),
            regr_slope(*log_columns).alias("elasticity"),
            regr_intercept(*log_columns).alias("intercept"),
            regr_r2(*log_columns).alias("r_squared"),
            has_variance.alias("varies"),
        )
        .filter(col("varies") & (col("order_count") >= min_orders))
        .drop("varies")
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    last_known: Month = LAST_OBSERVED_MONTH,
    horizon: int = 3,
) -> DataFrame:
    """Return forecast and actual order counts per category for the months after `last_known`."""
    return forecast_demand(current_orders(spark, data_dir), last_known, horizon)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of order quantity with respect to unit price."""
    return fit_elasticity(read_priced_orders(spark, data_dir))
