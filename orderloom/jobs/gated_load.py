"""Full load with a quality gate that quarantines files with too many malformed lines.

Such files usually have a different schema, so even their well-formed lines cannot be trusted.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from orderloom.jobs.etl import REJECTS_OUTPUT, publish
from orderloom.operators.parse import is_well_formed
from orderloom.operators.skew import LookupTable
from orderloom.plans.feed import (
    drop_headers,
    position_columns,
    get_rejected_rows,
    materialize_parsed_lines,
    get_latest_valid_rows,
)
from orderloom.schemas import BOOLEAN, LONG, struct_of
from orderloom.sources import tables
from orderloom.sources.csv_files import open_lines
from orderloom.sources.scratch import materialize, new_scratch_path, scratch_scope
from orderloom.sources.sinks import JsonlSink, Sink, require_setting

HELD_OUTPUT = "held_lines"
REPORT_OUTPUT = "load_report"
REPORT = struct_of(
    file_id=LONG, data_lines=LONG, rejected_lines=LONG, held=BOOLEAN, staged_orders=LONG
)
MAX_REJECT_RATE = Fraction(1, 10)


def run_with_quality_gate(
    spark: SparkSession,
    source: str,
    sink: Sink,
    max_reject_rate: Fraction = MAX_REJECT_RATE,
) -> None:
    """Load the CSV files under `source` that pass the quality gate."""
    require_setting(source, "the input location")
    with open_lines(spark, source, headers=True) as feed_df:
        load_with_quality_gate(feed_df, sink, max_reject_rate)


def load_with_quality_gate(
    feed_df: DataFrame, sink: Sink, max_reject_rate: Fraction = MAX_REJECT_RATE
) -> None:
    """Publish the files whose fraction of malformed lines is at most `max_reject_rate`.

    `feed_df` contains all lines, including headers, and each is parsed once. All files are checked
    before anything is published. Failing files are quarantined in full to `held_lines`, and
    `load_report` records the outcome for each file.
    """
    file_cols = [name for name in position_columns(feed_df) if name != "line_no"]
    file_key = "file_path" if "file_path" in file_cols else "file_id"
    malformed_flag = (~is_well_formed()).cast("long")
    rejected_data_lines = F.sum(malformed_flag) - min_by(malformed_flag, "line_no")
    scaled_threshold = col("data_lines") * max_reject_rate.numerator

    with scratch_scope():
        parsed_df = materialize_parsed_lines(feed_df)
        file_quality_df = materialize(
            parsed_df.groupBy(*file_cols)
            .agg(
                (count("*") - 1).alias("data_lines"),
                rejected_data_lines.alias("rejected_lines"),
            )
            .withColumn(
                "held",
                col("rejected_lines") * max_reject_rate.denominator > scaled_threshold,
            )
        )
        quarantined_files = LookupTable(
            file_quality_df.filter("held").select(file_key), file_key
        )
        data_rows_df = drop_headers(parsed_df)
        latest_df = materialize(
            get_latest_valid_rows(quarantined_files.join_to(data_rows_df, "anti"))
        )
        staged_counts_df = latest_df.groupBy(file_key).agg(
            count("*").alias("staged_orders")
        )
        side_outputs = {
            HELD_OUTPUT: quarantined_files.join_to(feed_df, "semi").select(
                *position_columns(feed_df), "line"
            ),
            REJECTS_OUTPUT: get_rejected_rows(data_rows_df),
            REPORT_OUTPUT: file_quality_df.join(
                staged_counts_df, file_key, "left"
            ).fillna(0),
        }
        publish(sink, latest_df, side_outputs)


def quality_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed through the quality gate and return a report with one row per file."""
    sink = JsonlSink(spark, new_scratch_path(spark, "gated"))
    load_with_quality_gate(tables.order_feed(spark, data_dir), sink)
    return sink.read(REPORT_OUTPUT, REPORT)
