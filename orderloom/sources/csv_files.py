"""Read order CSV files as numbered lines.

Input position determines the latest version of an order. Files are sorted by all the numbers in
their names, from left to right, and then by path: `orders-9.csv` comes before `orders-10.csv`,
and `orders_20240109_17.csv` before `orders_20240110_1.csv`. The last number is the `file_id`.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.operators.skew import broadcast_if_small
from orderloom.settings import session_defaults
from orderloom.sources.scratch import scratch_scope

Source = str | Sequence[str]

# Column holding the file sort key from `extract_file_numbers`, computed once per split.
FILE_ORDER_COLUMN = "file_order"

# A hyphen is a minus sign only at the start or after an underscore. Digits in file extensions and
# URI percent-escapes are ignored.
_NUMBER_PATTERN = r"(?:(?<![^_])-)?[0-9]++"
_ESCAPE_OR_EXTENSION_PATTERN = r"%[0-9A-Fa-f]{2}|(?:\.[A-Za-z][A-Za-z0-9]*+)++\z"
# Split on line feeds only. Use the text reader because the CSV reader drops blank lines.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_SPLIT_KEY = ["file_path", "_split_start"]


def extract_file_numbers(file_path: Column | str) -> Column:
    """Extract the numbers in a file name as an array that sorts files from earliest to latest."""
    name = regexp_replace(
        substring_index(file_path, "/", -1), _ESCAPE_OR_EXTENSION_PATTERN, " "
    )
    return regexp_extract_all(name, lit(_NUMBER_PATTERN), 0).try_cast(
        "array<decimal(38,0)>"
    )


def extract_file_id(file_path: Column) -> Column:
    """Extract the last number in a file name, defaulting to 0."""
    return zeroifnull(
        try_element_at(extract_file_numbers(file_path), lit(-1)).try_cast("long")
    )


def scan_settings(spark: SparkSession) -> dict[str, int]:
    """Return Spark settings tuned for scanning input files of widely varying sizes."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return {
        # By default, splits depend on the number of active cores. Line numbering scans the input
        # twice, so split boundaries must stay stable when executors are added or removed.
        "spark.sql.files.minPartitionNum": num_tasks,
        # Parsing costs more than opening files, so balance tasks by bytes rather than file count.
        "spark.sql.files.openCostInBytes": 32 * 2**10,
        # By default, file listing launches one task per input path.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(num_tasks, 16),
    }


@contextmanager
def open_lines(
    spark: SparkSession, source: Source, headers: bool = False
) -> Iterator[DataFrame]:
    """Scan files, folders or globs as `file_id`, `file_path`, `line_no`, `line` and `file_order`.

    The DataFrame reads directly from the files and is valid until the context exits.
    """
    with scratch_scope(), session_defaults(spark, scan_settings(spark)):
        yield number_lines(_scan(spark, source), headers)


def read_lines(spark: SparkSession, source: Source, headers: bool = False) -> DataFrame:
    """Scan like `open_lines`, but without a context manager and using the session's settings.

    If the executor count can change, set `spark.sql.files.minPartitionNum`: the read fails if split
    boundaries change after their lines have been counted.
    """
    return number_lines(_scan(spark, source), headers).drop(FILE_ORDER_COLUMN)


def _scan(spark: SparkSession, source: Source) -> DataFrame:
    paths = [source] if isinstance(source, str) else list(source)
    return _add_file_metadata(spark.read.options(**_TEXT_OPTIONS).text(paths))


def stream_raw_lines(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Stream raw lines from newly landed files. Apply `number_lines` to each micro-batch."""
    reader = spark.readStream.schema("value string").options(**_TEXT_OPTIONS, **options)
    return _add_file_metadata(reader.text(source))


def _add_file_metadata(text_df: DataFrame) -> DataFrame:
    value = col("value")
    # Truncate as binary to avoid two passes over the line's characters.
    without_cr = left(value.cast("binary"), octet_length(value) - 1).cast("string")
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("_split_start"),
        when(value.endswith("\r"), without_cr).otherwise(value).alias("line"),
    )


def number_lines(raw_lines: DataFrame, headers: bool = False) -> DataFrame:
    """Number the lines of each file from 1. Line 1 is always dropped unless `headers` is set.

    Large files are read by multiple tasks. A first pass counts the lines in each split to compute
    its line number offset, so the lines themselves are neither sorted nor collected.
    Splits are keyed by a hash, so the counts for over a million splits can still be broadcast.
    """
    indexed_lines = raw_lines.withColumn("_row", monotonically_increasing_id())
    split_id = xxhash64(*_SPLIT_KEY).alias("_split")
    running_total = F.sum("_lines").over(
        Window.partitionBy("file_path").orderBy("_split_start")
    )
    split_stats = (
        indexed_lines.groupBy(*_SPLIT_KEY)
        .agg(count("*").alias("_lines"), F.max("_row").alias("_last_row"))
        .withColumns(
            {"_last_line": running_total, "file_id": extract_file_id(col("file_path"))}
        )
        .withColumn(FILE_ORDER_COLUMN, extract_file_numbers("file_path"))
        .select(
            split_id, "_lines", "_last_row", "_last_line", "file_id", FILE_ORDER_COLUMN
        )
    )
    end_offset = col("_last_row") - col("_row")
    line_no = when(
        end_offset.between(0, col("_lines") - 1), col("_last_line") - end_offset
    )
    split_error = raise_error(
        "the input files or their splits changed while they were being read"
    )
    lines = (
        indexed_lines.select("*", split_id)
        .join(broadcast_if_small(split_stats), "_split", "left")
        .withColumn("line_no", line_no.otherwise(split_error))
        .select("file_id", "file_path", "line_no", "line", FILE_ORDER_COLUMN)
    )
    return lines if headers else lines.filter(col("line_no") > 1)


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """List `file_id` and `file_path` of the non-empty files under `source` without reading them."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(source)
    )
    file_path = col("_metadata.file_path")
    return listing.select(
        extract_file_id(file_path).alias("file_id"), file_path.alias("file_path")
    )


def uri_to_literal_path(file_path: str) -> str:
    """Decode a `file_path` URI and escape glob characters so a reader matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_path))
