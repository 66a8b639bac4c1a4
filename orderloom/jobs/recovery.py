"""Recover orders that a positional, line-by-line load silently misparses.

Results contain the position and the nine typed fields of each order, before any cleaning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from orderloom.audits.layouts import (
    infer_layouts,
    split_at_separator,
    strip_byte_order_mark,
)
from orderloom.functions.delimited import closes_quotes, ends_inside_quotes
from orderloom.operators.parse import (
    drop_malformed,
    is_well_formed,
    map_fields_to_columns,
    parse_lines,
    cast_order_fields,
)
from orderloom.operators.sequences import collapse_runs
from orderloom.operators.skew import LookupTable, broadcast_if_small
from orderloom.plans.feed import read_feed_lines, position_columns
from orderloom.schemas import ORDER_FIELDS
from orderloom.sources import tables
from orderloom.sources.scratch import materialize


def reassemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble and parse records that span several lines due to newlines in quoted fields.

    The regular load parses the first line as an order missing its trailing fields and rejects the
    rest. Lines are concatenated only if the last one closes the open quote and no continuation
    line is a well-formed order on its own.
    """
    position_cols = position_columns(lines)
    file_cols = [name for name in position_cols if name != "line_no"]
    line_no = explode(sequence("first", "last")).alias("line_no")
    spans = broadcast_if_small(_find_quoted_spans(lines).select("*", line_no))
    is_fragment = (col("line_no") == col("first")) | ~is_well_formed()
    fragments = sort_array(collect_list(struct("line_no", "line")))
    reassembled = (
        parse_lines(lines.join(spans, position_cols))
        .filter(is_fragment)
        .groupBy(*file_cols, col("first").alias("line_no"), "last")
        .agg(array_join(fragments.line, "\n").alias("line"), count("*").alias("pieces"))
        .filter(col("pieces") == col("last") - col("line_no") + 1)
        .select(*position_cols, "line")
    )
    return drop_malformed(parse_lines(reassembled)).select(
        *position_cols, *ORDER_FIELDS
    )


def _find_quoted_spans(lines: DataFrame) -> DataFrame:
    """Find the `first` and `last` line numbers of each multiline quoted span.

    A line with an unclosed quote starts a span only if the next quote marker closes that quote.
    """
    file_cols = [name for name in position_columns(lines) if name != "line_no"]
    line = col("line")
    opens = ends_inside_quotes(line)
    closes = closes_quotes(line)
    reopens = closes & ends_inside_quotes(concat(lit('"'), line))
    marker = struct(
        *file_cols, "line_no", opens.alias("opens"), closes.alias("closes")
    ).alias("mark")
    markers = lines.filter((opens | closes) & ~reopens).select(
        file_cols[-1], "line_no", marker
    )
    return (
        collapse_runs(materialize(markers), file_cols[-1], ["line_no"], ["mark"])
        .filter(col("mark.opens") & col("next_run.mark.closes"))
        .select(*(f"mark.{name}" for name in file_cols), "line_no", "next_run.line_no")
        .toDF(*file_cols, "first", "last")
    )


def read_by_layout(feed: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse files with nonstandard columns, a different delimiter or no header using `layouts`.

    `layouts` is the output of `infer_layouts`, optionally corrected by hand. Header rows are
    dropped because they have no numeric values. A file that yields no orders (e.g. its order id
    column cannot be mapped) is reported as one row with its `file_id` and `recovered` set to false.
    """
    field = col("proposed_field")
    position = col("position")
    field_positions = [F.min(when(field == name, position)) for name in ORDER_FIELDS]
    misread_files = materialize(
        layouts.groupBy("file_id", "separator")
        .agg(
            array(*field_positions).alias("places"),
            bool_or(col("misread") | ~col("has_header")).alias("misread"),
        )
        .filter("misread")
    )
    has_order_id = get("places", ORDER_FIELDS.index("order_id")).isNotNull()
    lines = (
        LookupTable(misread_files.filter(has_order_id), "file_id")
        .join_to(feed)
        .withColumn("line", strip_byte_order_mark(col("line")))
        .withColumn("written", split_at_separator(col("line")))
    )
    reordered_fields = [
        get("written", get("places", i) - 1) for i in range(len(ORDER_FIELDS))
    ]
    orders = drop_malformed(
        cast_order_fields(map_fields_to_columns(lines, array(*reordered_fields)))
    )
    orders = materialize(orders.select("file_id", "line_no", *ORDER_FIELDS))
    unrecovered_files = misread_files.select("file_id").join(
        orders.select("file_id").distinct(), "file_id", "anti"
    )
    report = orders.unionByName(unrecovered_files, allowMissingColumns=True)
    return report.withColumn("recovered", col("line_no").isNotNull())


def rejoin_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's reassembled multiline records, each with the position of its first line."""
    return reassemble_multiline_records(read_feed_lines(spark, data_dir))


def recover_misread_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse orders from the feed's nonstandard files using layouts inferred from their values."""
    feed = tables.order_feed(spark, data_dir)
    return read_by_layout(feed, infer_layouts(feed))
