"""Label normalisation and derived columns. All transformations expect already stripped text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, year

from orderloom.functions.dates import parse_day
from orderloom.functions.money import line_total
from orderloom.functions.orders import USUAL_STATUSES
from orderloom.functions.text import is_word, title

LABEL_COLUMNS = ("status", "category")
_COMMON_LABELS = {"status": USUAL_STATUSES}


def title_case(rows: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Title-case labels so that values differing only in case group together."""
    return rows.withColumns(
        {name: title(name, _COMMON_LABELS.get(name, ())) for name in columns}
    )


def add_revenue(rows: DataFrame) -> DataFrame:
    """Add `revenue`: the quantity times the unit price `amount`, rounded to the cent."""
    return rows.withColumn("revenue", line_total("qty", "amount"))


def flag_promotion(rows: DataFrame) -> DataFrame:
    """Add `has_promotion`: true for any non-empty `promotion_ids` string, even `0` or `None`."""
    return rows.withColumn("has_promotion", col("promotion_ids") != "")


def flag_b2b(rows: DataFrame) -> DataFrame:
    """Convert `is_b2b` to a boolean: only the string `true` matches, not `1` or `yes`."""
    return rows.withColumn("is_b2b", is_word("is_b2b", "true"))


def flag_express(rows: DataFrame) -> DataFrame:
    """Add `is_express`: only the service level `Expedited` matches, not `Express`."""
    return rows.withColumn("is_express", is_word("ship_service_level", "expedited"))


def add_order_day(rows: DataFrame) -> DataFrame:
    """Add `order_day`: `order_date` as a date, or null if it cannot be parsed."""
    return rows.withColumn("order_day", parse_day("order_date"))


def add_order_period(rows: DataFrame) -> DataFrame:
    """Add `order_day`, `order_year` and `order_month`, all null for orders without a valid date."""
    return add_order_day(rows).withColumns(
        {"order_year": year("order_day"), "order_month": month("order_day")}
    )


def enrich(rows: DataFrame) -> DataFrame:
    """Normalise labels and add the derived columns of the staging table."""
    return (
        rows.transform(title_case)
        .transform(add_revenue)
        .transform(flag_promotion)
        .transform(flag_b2b)
        .transform(flag_express)
        .transform(add_order_period)
        .drop("order_day")
    )
