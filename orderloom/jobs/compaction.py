"""Compact the small files left by repeated appends to a month-partitioned table.

Spark's partition overwrite is not atomic and briefly leaves the partition empty. To allow recovery,
the rows are first staged inside the table directory, and each run starts by applying any pending
staged copy. Do not append to the table while a compaction is running or awaiting recovery.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    ceil,
    col,
    concat_ws,
    count,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from orderloom.operators.skew import broadcast_if_small
from orderloom.schemas import CLEAN_RECORDS, INT, PERIOD, struct_of
from orderloom.settings import session_defaults
from orderloom.sources.files import Folder, NewFolder
from orderloom.sources.partitioned import read_by_month
from orderloom.sources.scratch import materialize

TARGET_ROWS = 1_000_000

# Spark readers ignore directories whose names start with an underscore.
_COMPACTION_DIR = "_compaction"
_SAVED, _APPLIED = "_SAVED", "_APPLIED"

# Each task writes one file. Allow concurrent writers so Spark skips sorting its rows by partition.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 2}

log = logging.getLogger(__name__)


def compact(
    spark: SparkSession,
    table: str,
    target_rows: int = TARGET_ROWS,
    schema: StructType = CLEAN_RECORDS,
) -> DataFrame:
    """Compact each partition into the fewest files of at most `target_rows`, preserving its rows.

    Partitions that are already compact are skipped. Returns one row per partition with
    `files_before`, `files_after` and a `rewritten` flag.
    """
    if target_rows < 1:
        raise ValueError("a file must be allowed at least one row")
    for name in Folder(spark, f"{table}/{_COMPACTION_DIR}").names():
        leftover_dir = Folder(spark, f"{table}/{_COMPACTION_DIR}/{name}")
        if leftover_dir.has(_SAVED) and not leftover_dir.has(_APPLIED):
            _apply(spark, leftover_dir, table, schema)
        log.warning(
            "%s is left from a stopped compaction and can be removed", leftover_dir.path
        )

    plan_df = materialize(
        _plan_compaction(_list_data_files(spark, table, schema), target_rows)
    )
    if output_file_count := plan_df.agg(
        F.max(col("first_target") + col("targets"))
    ).first()[0]:
        staging_dir = NewFolder(spark, f"{table}/{_COMPACTION_DIR}")
        _assign_target_files(
            spark, table, schema, plan_df.filter("rewritten")
        ).write.parquet(staging_dir.path)
        staging_dir.publish_text(_SAVED, str(output_file_count))
        _apply(spark, staging_dir, table, schema)
        staging_dir.remove()

    before_df = plan_df.select(*PERIOD, "rewritten")
    combined_df = before_df.unionByName(
        _list_data_files(spark, table, schema), allowMissingColumns=True
    )
    return combined_df.groupBy(*PERIOD).agg(
        count("rewritten").alias("files_before"),
        count("file").alias("files_after"),
        bool_or("rewritten").alias("rewritten"),
    )


def _list_data_files(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """List each data file with its partition and row count, reading only Parquet footers."""
    file_col = col("_metadata.file_path").alias("file")
    row_counts_df = spark.read.schema(schema).parquet(table).groupBy(file_col).count()
    partition_cols = (
        regexp_extract("file", rf".*/{name}=(\w+)/", 1).try_cast(INT) for name in PERIOD
    )
    files_df = spark.read.format("binaryFile").load(table).select(file_col)
    stats_df = files_df.join(row_counts_df, "file", "left").select(
        *partition_cols, "file", zeroifnull("count")
    )
    return stats_df.toDF(*PERIOD, "file", "rows")


def _plan_compaction(files: DataFrame, target_rows: int) -> DataFrame:
    """Determine which partitions to rewrite, with each one's output file count and starting index."""
    partition_window = Window.partitionBy(*PERIOD)
    row_count = col("rows")
    required_files = ceil(F.sum(row_count) / target_rows)
    needs_rewrite = (
        (count("*") != required_files) | (F.max(row_count) > target_rows)
    ) & (required_files > 0)
    partitions_df = files.groupBy(struct(*PERIOD).alias("period")).agg(
        F.sum(row_count).alias("total"),
        needs_rewrite.alias("rewritten"),
        when(needs_rewrite, required_files).otherwise(0).alias("targets"),
    )
    first_target = F.sum("targets").over(Window.orderBy("period")) - col("targets")
    row_offset = F.sum(row_count).over(partition_window.orderBy("file")) - row_count
    offsets_df = files.withColumns(
        {"period": struct(*PERIOD), "rows_before": row_offset}
    )
    return offsets_df.join(
        partitions_df.withColumn("first_target", first_target), "period"
    )


def _assign_target_files(
    spark: SparkSession, table: str, schema: StructType, files: DataFrame
) -> DataFrame:
    """Read the given files and distribute each partition's rows evenly across `target` file IDs."""
    # One label per month is small enough to collect, and filtering on them enables partition pruning.
    partition_label = concat_ws("-", *PERIOD)
    selected_labels = [
        row[0] for row in files.select(partition_label).distinct().collect()
    ]
    row_index = col("rows_before") + col("row")
    target_offset = call_function("div", row_index * col("targets"), col("total"))
    return (
        spark.read.schema(schema)
        .parquet(table)
        .filter(partition_label.isin(selected_labels))
        .withColumns(
            {"file": col("_metadata.file_path"), "row": col("_metadata.row_index")}
        )
        .join(broadcast_if_small(files.drop(*PERIOD)), "file")
        .select(
            *schema.names,
            (col("first_target") + target_offset).cast(INT).alias("target"),
        )
    )


def _apply(spark: SparkSession, copy: Folder, table: str, schema: StructType) -> None:
    with session_defaults(spark, _UNSORTED_WRITE_CONF):
        (
            spark.read.schema(struct_of(schema, target=INT))
            .parquet(copy.path)
            .repartitionById(int(copy.read_text(_SAVED)), "target")
            .drop("target")
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
            .partitionBy(*PERIOD)
            .parquet(table)
        )
    copy.publish_text(_APPLIED, "")


def compaction_report(
    spark: SparkSession, table: str, target_rows: int = TARGET_ROWS
) -> DataFrame:
    """Compact a table of cleaned records and return file counts with post-compaction control totals."""
    file_counts_df = compact(spark, table, target_rows)
    totals_df = (
        read_by_month(spark, table, CLEAN_RECORDS)
        .groupBy(struct(*PERIOD).alias("period"))
        .agg(count("*").alias("record_count"), F.sum("qty").alias("total_units"))
    )
    return file_counts_df.join(totals_df, struct(*PERIOD) == col("period")).drop(
        "period"
    )
