"""Profiles of the values in the order log, before any cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    min_by,
    struct,
    when,
)

from orderloom.functions.numbers import is_finite
from orderloom.functions.text import strip, title
from orderloom.operators.enrich import LABEL_COLUMNS
from orderloom.plans.records import dedup_records
from orderloom.schemas import DOUBLE, LONG, ORDER, ORDER_FIELDS, TEXT, TEXT_FIELDS
from orderloom.sources import tables

# Each type has its own column, since doubles cannot represent all 64-bit integers exactly.
_VALUE_COLUMNS = {"text": TEXT, "integer": LONG, "real": DOUBLE}


def _build_field_struct(name: str) -> Column:
    value_columns = (
        (col(name) if ORDER[name].dataType == dtype else lit(None).cast(dtype)).alias(
            alias
        )
        for alias, dtype in _VALUE_COLUMNS.items()
    )
    return struct(lit(name).alias("column_name"), *value_columns)


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile nulls, blanks, cardinality, lengths and ranges of all order fields in one scan."""
    value_counts = (
        records.select(inline(array(*map(_build_field_struct, ORDER_FIELDS))))
        .groupBy("column_name", *_VALUE_COLUMNS)
        .count()
    )
    # Add a zero-count row per field so that every field is profiled even if the log is empty.
    placeholders = records.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(ORDER_FIELDS))).alias("column_name"), lit(0).alias("count")
    )
    row_count, text = col("count"), col("text")
    number = coalesce(col("integer").cast(DOUBLE), "real")
    is_null = text.isNull() & number.isNull()
    blank_count = F.sum(when(strip(text) == "", row_count).otherwise(0))
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_null, row_count).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            when(col("column_name").isin(*TEXT_FIELDS), blank_count).alias(
                "blank_count"
            ),
            F.max(length(text)).alias("max_length"),
            F.min(when(is_finite(number), number)).alias("min_value"),
            F.max(when(is_finite(number), number)).alias("max_value"),
        )
    )


def count_spelling_variants(records: DataFrame) -> DataFrame:
    """Count records and raw spellings per normalised status or category, with the top spelling."""
    spelling_counts = (
        dedup_records(records)
        .fillna("", list(LABEL_COLUMNS))
        .unpivot([], list(LABEL_COLUMNS), "field", "spelling")
        .groupBy("field", "spelling")
        .count()
    )
    return spelling_counts.groupBy(
        "field", title(strip(col("spelling"))).alias("label")
    ).agg(
        F.sum("count").alias("record_count"),
        count("*").alias("spellings"),
        min_by("spelling", struct(-col("count"), "spelling")).alias("top_spelling"),
        F.max("count").alias("top_count"),
    )


def record_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order field in the raw log."""
    return profile_columns(tables.order_records(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw spellings that map to each normalised label."""
    return count_spelling_variants(tables.order_records(spark, data_dir))
