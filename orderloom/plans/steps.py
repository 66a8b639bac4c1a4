"""Individual load steps, each run over a full table so that its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import clean, enrich, parse
from orderloom.plans.feed import read_feed_lines
from orderloom.plans.records import current_orders
from orderloom.schemas import MEASURES, OPTIONAL_DEFAULTS, ORDER_FIELDS, PERIOD, STAGING
from orderloom.sources import jsonl, sinks, tables
from orderloom.sources.scratch import create_scratch_database, new_scratch_path

_POSITION_COLUMNS = ("file_id", "line_no")


def split_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feed line into nine raw string fields, padding short lines with nulls."""
    fields = parse.split_csv_fields(read_feed_lines(spark, data_dir))
    return fields.select(*_POSITION_COLUMNS, "n_fields", *ORDER_FIELDS)


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each feed line's quantity and amount to numbers, or null if missing or unparseable."""
    return parse.cast_measures(split_csv_fields(spark, data_dir)).select(
        *_POSITION_COLUMNS, *MEASURES
    )


def default_optional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three optional fields of each feed line, filling missing values with defaults."""
    filled = parse.default_optional_fields(split_csv_fields(spark, data_dir))
    return filled.select(*_POSITION_COLUMNS, *OPTIONAL_DEFAULTS)


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the feed lines that have all required fields and a parseable quantity and amount."""
    well_formed = parse.drop_malformed(
        parse.parse_lines(read_feed_lines(spark, data_dir))
    )
    return well_formed.select(*_POSITION_COLUMNS, "line")


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC ingestion timestamp to each feed line."""
    return parse.stamp_ingestion(read_feed_lines(spark, data_dir))


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the log records with a positive quantity and amount."""
    return clean.filter_positive(tables.order_records(spark, data_dir))


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the seven text fields of each log record."""
    return parse.strip_text(tables.order_records(spark, data_dir))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the status and category of each log record to title case."""
    return enrich.title_case(strip_text(spark, data_dir)).select(
        "record_id", *enrich.LABEL_COLUMNS
    )


def add_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue of each log record."""
    with_revenue = enrich.add_revenue(tables.order_records(spark, data_dir))
    return with_revenue.select("record_id", *MEASURES, "revenue")


def flag_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each log record has a promotion."""
    flagged = enrich.flag_promotion(strip_text(spark, data_dir))
    return flagged.select("record_id", "promotion_ids", "has_promotion")


def flag_b2b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each log record comes from a business buyer."""
    return enrich.flag_b2b(strip_text(spark, data_dir)).select("record_id", "is_b2b")


def flag_express(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each log record uses express shipping."""
    flagged = enrich.flag_express(strip_text(spark, data_dir))
    return flagged.select("record_id", "ship_service_level", "is_express")


def add_order_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the order year and month of each log record."""
    with_period = enrich.add_order_period(strip_text(spark, data_dir))
    return with_period.select("record_id", "order_date", *PERIOD)


def to_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each current order to the JSON line that would be published for it."""
    return jsonl.to_json_lines(current_orders(spark, data_dir).select(*STAGING.names))


def write_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current orders to JSON Lines shards and read them back as a consumer would."""
    path = new_scratch_path(spark, "orders_staging")
    jsonl.write_jsonl(current_orders(spark, data_dir).select(*STAGING.names), path)
    return jsonl.read_jsonl(spark, path, STAGING)


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current orders to a catalog table and read them back as a consumer would."""
    table_name = f"{create_scratch_database(spark)}.orders_staging"
    sinks.overwrite_table(
        current_orders(spark, data_dir).select(*STAGING.names), table_name
    )
    return spark.table(table_name)
