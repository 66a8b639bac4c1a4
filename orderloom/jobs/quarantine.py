"""Quarantine rows that the load would otherwise drop silently, and recover the repairable ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, size, when

from orderloom.functions.delimited import split_raw
from orderloom.operators.clean import get_invalid_rows, filter_positive
from orderloom.operators.parse import (
    is_well_formed,
    map_fields_to_columns,
    strip_text,
    cast_order_fields,
)
from orderloom.plans.feed import read_feed_lines, position_columns, rejected_lines
from orderloom.plans.records import dedup_records
from orderloom.schemas import MEASURES, ORDER_FIELDS, REQUIRED_FIELDS
from orderloom.sources import tables
from orderloom.sources.scratch import new_scratch_path


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the raw malformed lines with their position and reject reason; return the table."""
    return tables.write_parquet(rejected_lines(lines), path)


def quarantine_records(
    records: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write deduplicated records to `passed` or, with a reason, to `dropped`; return both."""
    passed = dedup_records(filter_positive(records))
    dropped = dedup_records(get_invalid_rows(records))
    return (
        tables.write_parquet(passed, f"{output_dir}/passed"),
        tables.write_parquet(dropped, f"{output_dir}/dropped"),
    )


def repair_and_parse(lines: DataFrame) -> DataFrame:
    """Parse lines after fixing three formatting problems caused by spreadsheet exports.

    Handles semicolon delimiters, quantities written as `2.0`, and amounts with a currency symbol
    or a decimal comma.
    """
    comma_fields = split_raw("line")
    has_enough_fields = size(comma_fields) >= len(REQUIRED_FIELDS)
    fields = map_fields_to_columns(
        lines, when(has_enough_fields, comma_fields).otherwise(split_raw("line", ";"))
    )
    stripped_amount = regexp_replace("amount", r"\A[$€]", "")
    repairs = {
        "qty": regexp_replace("qty", r"\.0\z", ""),
        "amount": regexp_replace(stripped_amount, r",(?=[0-9]{1,2}\z)", "."),
    }
    return cast_order_fields(strip_text(fields, MEASURES).withColumns(repairs))


def replay_quarantine(
    quarantine: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split quarantined lines into two tables under `output_dir` and return both.

    `recovered` holds the position and nine fields of each line that parses after repair.
    `quarantine` holds all other lines, unchanged.
    """
    parsed = repair_and_parse(quarantine)
    recovered = parsed.filter(is_well_formed()).select(
        *position_columns(quarantine), *ORDER_FIELDS
    )
    remaining = parsed.filter(~is_well_formed()).select(*quarantine.columns)
    return (
        tables.write_parquet(recovered, f"{output_dir}/recovered"),
        tables.write_parquet(remaining, f"{output_dir}/quarantine"),
    )


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed's malformed lines and list them with their reject reason."""
    quarantined = quarantine_lines(
        read_feed_lines(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return quarantined.drop("line")


def dropped_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the order log and return the invalid records with their reject reason."""
    records = tables.order_records(spark, data_dir)
    _, dropped = quarantine_records(records, new_scratch_path(spark, "cleaning"))
    return dropped.select("record_id", "order_id", "status", *MEASURES, "reason")


def replay_repaired_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed's quarantined lines and report whether each one was recovered."""
    quarantined = quarantine_lines(
        read_feed_lines(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    recovered, remaining = replay_quarantine(
        quarantined, new_scratch_path(spark, "replay")
    )
    return (
        recovered.withColumn("recovered", lit(True))
        .unionByName(
            remaining.withColumn("recovered", lit(False)), allowMissingColumns=True
        )
        .select("file_id", "line_no", "recovered", "order_id", *MEASURES)
    )
