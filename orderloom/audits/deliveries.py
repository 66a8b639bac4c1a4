"""Delivery checks for missing, unlisted, truncated and duplicate files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    lit,
    row_number,
    sha2,
    shiftright,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.operators.skew import LookupTable
from orderloom.plans.feed import read_feed_lines
from orderloom.sources import tables
from orderloom.sources.scratch import materialize

# Lines are ranked in blocks of 2**16 line numbers, so that no file has to fit in one task.
_BLOCK_BITS = 16


def check_deliveries(feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Compare each file's line count, including the header, with the delivery manifest."""
    received_counts = feed.groupBy("file_id").agg(count("*").alias("actual_lines"))
    manifest = feed_files.select(
        "file_id", "sender", "declared_lines", lit(True).alias("listed")
    )
    actual = col("actual_lines")
    declared = col("declared_lines")
    delivery_status = (
        when(col("listed").isNull(), "unlisted")
        .when(actual.isNull(), "missing")
        .when(declared.isNull(), "undeclared")
        .when(actual < declared, "short")
        .when(actual > declared, "long")
        .otherwise("complete")
    )
    return manifest.join(received_counts, "file_id", "full").select(
        "file_id",
        "sender",
        declared,
        zeroifnull(actual).alias("actual_lines"),
        delivery_status.alias("verdict"),
    )


def find_resends(lines: DataFrame) -> DataFrame:
    """Group files with identical data lines in the same order; the lowest ID is the original.

    A cheap, order-independent checksum rules out nearly all files without shuffling their lines.
    Only files with matching checksums are then compared by a SHA-256 digest of their content.
    """
    hash_sum = F.sum(xxhash64("line").cast("decimal(20,0)"))
    checksums = materialize(
        lines.groupBy("file_id").agg(
            count("*").alias("data_lines"),
            concat_ws(":", count("*"), hash_sum).alias("checksum"),
        )
    )
    unique_files = (
        checksums.groupBy("checksum")
        .agg(F.min("file_id").alias("file_id"), count("*").alias("files"))
        .filter(col("files") == 1)
    )
    candidates = LookupTable(
        checksums.join(unique_files, "file_id", "anti").select("file_id"), "file_id"
    )
    fingerprints = materialize(
        checksums.join(
            _compute_content_digests(candidates.join_to(lines, "semi")),
            "file_id",
            "left",
        ).select(
            "file_id",
            "data_lines",
            concat_ws(":", "checksum", "digest").alias("content"),
        )
    )
    groups = fingerprints.groupBy("content").agg(
        F.min("file_id").alias("original_file_id"), count("*").alias("copies")
    )
    is_resend = col("file_id") != col("original_file_id")
    return (
        LookupTable(groups, "content")
        .join_to(fingerprints)
        .select(
            "file_id",
            "data_lines",
            "original_file_id",
            "copies",
            is_resend.alias("is_resend"),
        )
    )


def _compute_content_digests(lines: DataFrame) -> DataFrame:
    """XOR the SHA-256 of each (rank, line) per file. Use ranks because `line_no` may have gaps."""
    lines = lines.withColumn("block", shiftright("line_no", _BLOCK_BITS))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_id", "block")
        .count()
        .select(
            "file_id", "block", (cumulative_count - col("count")).alias("lines_before")
        )
    )
    block_window = Window.partitionBy("file_id", "block").orderBy("line_no")
    rank = col("lines_before") + row_number().over(block_window)
    hash_words = [
        conv(substring("sha", pos, 16), 16, -10).cast("long") for pos in (1, 17, 33, 49)
    ]
    return (
        lines.join(block_offsets, ["file_id", "block"])
        .select("file_id", sha2(concat_ws(":", rank, "line"), 256).alias("sha"))
        .groupBy("file_id")
        .agg(concat_ws(":", *map(bit_xor, hash_words)).alias("digest"))
    )


def feed_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery status of every expected or received file."""
    return check_deliveries(
        tables.order_feed(spark, data_dir), tables.feed_files(spark, data_dir)
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files resent under a new ID, whose stale rows would overwrite newer versions."""
    return find_resends(read_feed_lines(spark, data_dir))
