"""JSON Lines I/O with keys in column order, explicit nulls and microsecond NTZ timestamps."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    json_object_keys,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from orderloom.schemas import TEXT, struct_of
from orderloom.sources.files import require_replaceable

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialise each row to a single `json` column, in the same format as `write_jsonl`."""
    return df.select(to_json(struct("*"), _WRITE_OPTIONS).alias("json"))


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write `df` as JSON Lines, one shard per task, overwriting existing shards under `path`."""
    require_replaceable(df.sparkSession, path, "json")
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).json(path)


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read shards written by `write_jsonl`. A malformed line fails the query."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def validate_jsonl(
    spark: SparkSession, path: str, schema: StructType, nullable: Collection[str] = ()
) -> DataFrame:
    """Validate untrusted shards, returning the schema's columns, the raw `line` and a `fits` flag.

    Spark's reader fills in missing keys, ignores unknown ones and coerces numbers to strings. Here
    a line is valid only if it is an object with exactly the schema's keys, values of the declared
    types and nulls only in `nullable` columns.
    """
    line = col("line")
    parsed = from_json(
        line, struct_of(schema, _fault=TEXT), {"columnNameOfCorruptRecord": "_fault"}
    )
    text_fields_pattern = "|".join(
        field.name for field in schema if field.dataType == TEXT
    )
    is_valid = (
        col("_fault").isNull()
        & sort_array(json_object_keys(line)).eqNullSafe(lit(sorted(schema.names)))
        & ~line.rlike(rf'"(?:{text_fields_pattern})"\s*+:\s*+(?!"|null)')
    )
    for name in schema.names:
        if name not in nullable:
            is_valid &= col(name).isNotNull()
    return (
        spark.read.text(path)
        .toDF("line")
        .select(line, inline(array(parsed)))
        .select(*schema.names, line, is_valid.alias("fits"))
    )
