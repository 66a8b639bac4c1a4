"""Explicit input and output schemas. The library never uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def struct_of(*schemas: StructType, **columns: DataType) -> StructType:
    """Return a schema with the fields of `schemas`, followed by `columns`."""
    fields = [field for schema in schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The fields of an order line, in CSV column order.
ORDER = struct_of(
    order_id=TEXT,
    order_date=TEXT,
    status=TEXT,
    category=TEXT,
    qty=LONG,
    amount=DOUBLE,
    promotion_ids=TEXT,
    is_b2b=TEXT,
    ship_service_level=TEXT,
)
ORDER_FIELDS = tuple(ORDER.names)
TEXT_FIELDS = tuple(field.name for field in ORDER if field.dataType == TEXT)
MEASURES = ("qty", "amount")

# Default values for the optional trailing fields of a line.
OPTIONAL_DEFAULTS = {"promotion_ids": "", "is_b2b": "False", "ship_service_level": ""}
REQUIRED_FIELDS = tuple(name for name in ORDER_FIELDS if name not in OPTIONAL_DEFAULTS)

ORDER_RECORDS = struct_of(struct_of(record_id=LONG), ORDER, ingestion_ts=TIMESTAMP)
ORDER_SNAPSHOT = struct_of(ORDER, ingestion_ts=TIMESTAMP)
ORDER_FEED = struct_of(file_id=LONG, line_no=LONG, line=TEXT)
FEED_FILES = struct_of(
    file_id=LONG, file_path=TEXT, sender=TEXT, landed_ts=TIMESTAMP, declared_lines=LONG
)

STAGING = struct_of(
    order_id=TEXT,
    order_date=TEXT,
    status=TEXT,
    category=TEXT,
    qty=LONG,
    amount=DOUBLE,
    promotion_ids=TEXT,
    is_b2b=BOOLEAN,
    ship_service_level=TEXT,
    ingestion_ts=TIMESTAMP,
    revenue=DOUBLE,
    has_promotion=BOOLEAN,
    is_express=BOOLEAN,
    order_year=INT,
    order_month=INT,
)
CLEAN_RECORDS = struct_of(struct_of(record_id=LONG), STAGING)
FLAGS = ("is_b2b", "is_express", "has_promotion")
PERIOD = ("order_year", "order_month")

SUMMARY = struct_of(
    category=TEXT,
    order_year=INT,
    order_month=INT,
    total_orders=LONG,
    total_units=LONG,
    total_revenue=DOUBLE,
)
SUMMARY_KEY = ("category", *PERIOD)

REJECTS = struct_of(
    file_id=LONG, file_path=TEXT, line_no=LONG, reason=TEXT, line_prefix=TEXT, line=TEXT
)
