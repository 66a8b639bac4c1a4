"""Column layout checks. The load reads by position, so it would misread nonstandard layouts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    forall,
    get,
    greatest,
    inline,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from orderloom.functions.delimited import split_raw, unquote
from orderloom.functions.numbers import parse_float
from orderloom.functions.text import strip
from orderloom.operators.dedup import top_n_per_key
from orderloom.operators.skew import LookupTable
from orderloom.schemas import ORDER_FIELDS, REQUIRED_FIELDS
from orderloom.sources import tables
from orderloom.sources.scratch import materialize

SEPARATORS = (",", ";", "\t", "|")

_COLUMN_KEY = ["file_id", "position"]


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the byte order mark (U+FEFF) that some programs write at the start of a file."""
    return regexp_replace(line, r"\A\x{FEFF}", "")


def _normalise_field(raw_field: Column) -> Column:
    return lower(strip(unquote(raw_field)))


def classify_headers(feed: DataFrame) -> DataFrame:
    """Classify each file's header `layout` and find the first position with an unexpected name."""
    header = strip_byte_order_mark(min_by("line", "line_no"))
    headers = feed.groupBy("file_id").agg(header.alias("header"))
    names = col("names")
    first_mismatch = coalesce(
        *(when(get(names, i) != name, i + 1) for i, name in enumerate(ORDER_FIELDS))
    )
    in_order = first_mismatch.isNull()
    num_columns = size(names)
    layout = (
        when(in_order & (num_columns > len(ORDER_FIELDS)), "extended")
        .when(in_order & (num_columns == len(ORDER_FIELDS)), "standard")
        .when(in_order & (num_columns >= len(REQUIRED_FIELDS)), "short")
        .when(size(array_except(lit(list(REQUIRED_FIELDS)), names)) == 0, "reordered")
        .when(arrays_overlap(names, lit(list(ORDER_FIELDS))), "renamed")
        .otherwise("unknown")
    )
    return headers.withColumn(
        "names", transform(split_raw("header"), _normalise_field)
    ).select("file_id", layout.alias("layout"), first_mismatch.alias("first_mismatch"))


def infer_layouts(feed: DataFrame) -> DataFrame:
    """Infer each file's mapping from columns to order fields, based on the column values.

    Value patterns for each field are learned from the whole feed, most of which is labelled
    correctly. Each value votes for the fields in which its pattern occurs. A column's candidate is
    the field with a majority of its votes, with the vote share as `confidence`; without a majority,
    it falls back to the header name. Each field is assigned to its top-voted column in the file.

    The result has one row per file and `position`. `misread` flags the columns that the
    positional load reads as something other than `proposed_field`.
    """
    dialects = materialize(_detect_dialects(feed))
    pattern_counts = materialize(
        _count_value_patterns(_get_data_lines(feed, dialects))
    ).filter(col("shape") != "")
    header_names = dialects.select(
        "file_id", posexplode("names").alias("at", "header_name")
    )
    columns = materialize(
        pattern_counts.groupBy(*_COLUMN_KEY)
        .agg(F.sum("count").alias("filled_cells"))
        .join(
            header_names.withColumn("position", col("at") + 1).drop("at"),
            _COLUMN_KEY,
            "full",
        )
        .join(dialects.select("file_id", "separator", "has_header"), "file_id")
    )

    header_field = when(col("header_name").isin(*ORDER_FIELDS), col("header_name"))
    positional_field = try_element_at(lit(list(ORDER_FIELDS)), col("position"))
    label = when(col("has_header"), header_field).otherwise(positional_field)
    votes = _assign_fields_by_vote(
        pattern_counts, columns.select(*_COLUMN_KEY, label.alias("field")).dropna()
    )
    has_majority = col("votes") > col("filled_cells") / 2
    candidates = columns.join(votes, _COLUMN_KEY, "left").select(
        *_COLUMN_KEY,
        when(has_majority, col("field"))
        .otherwise(header_field)
        .alias("proposed_field"),
        when(has_majority, F.round("votes", 4)).alias("votes"),
    )
    assignments = top_n_per_key(
        candidates, ["file_id", "proposed_field"], [desc("votes"), "position"], 1
    )

    proposed_field = col("proposed_field")
    loaded_field = when(col("separator") == ",", positional_field)
    return columns.join(assignments, _COLUMN_KEY, "left").select(
        *_COLUMN_KEY,
        "separator",
        "has_header",
        "header_name",
        proposed_field,
        F.round(col("votes") / col("filled_cells"), 4).alias("confidence"),
        (proposed_field.isNotNull() & ~proposed_field.eqNullSafe(loaded_field)).alias(
            "misread"
        ),
    )


def split_at_separator(line: Column) -> Column:
    """Split a line into raw fields using the delimiter in the `separator` column."""
    splits = (when(col("separator") == sep, split_raw(line, sep)) for sep in SEPARATORS)
    return coalesce(*splits)


def _detect_dialects(feed: DataFrame) -> DataFrame:
    """Detect each file's separator and header. A first line with a numeric field counts as data."""
    line = col("line")
    candidates = []
    for priority, sep in enumerate(reversed(SEPARATORS)):
        sep_count = octet_length(line) - octet_length(replace(line, lit(sep)))
        complete_line_count = count_if(sep_count >= len(REQUIRED_FIELDS) - 1)
        candidates.append(
            struct(
                complete_line_count.alias("lines"),
                lit(priority),
                lit(sep).alias("mark"),
            )
        )
    files = feed.groupBy("file_id").agg(
        greatest(*candidates)["mark"].alias("separator"),
        F.min("line_no").alias("first_line_no"),
        strip_byte_order_mark(min_by(line, "line_no")).alias("first_line"),
    )
    names = col("names")
    return (
        files.withColumn(
            "names", transform(split_at_separator(col("first_line")), _normalise_field)
        )
        .withColumn(
            "has_header", forall(names, lambda name: parse_float(name).isNull())
        )
        .withColumn("names", when(col("has_header"), names))
        .drop("first_line")
    )


def _get_data_lines(feed: DataFrame, dialects: DataFrame) -> DataFrame:
    """Return the non-header lines with their file's `separator`.

    The lookup table holds only files that differ from the defaults, which keeps it small.
    """
    first_data_line = col("first_line_no") + col("has_header").cast("long")
    overrides = dialects.select(
        "file_id", "separator", first_data_line.alias("data_from")
    ).filter((col("separator") != ",") | (col("data_from") != 2))
    lines = LookupTable(overrides, "file_id").join_to(feed, "left")
    return lines.fillna({"separator": ",", "data_from": 2}).filter(
        "line_no >= data_from"
    )


def _count_value_patterns(lines: DataFrame) -> DataFrame:
    """Count the values of each column by pattern (`shape`).

    A value without digits is its own pattern. Otherwise, letters and digits are masked, so that
    `wb-0300001` and `ap-0600417` share a pattern.
    """
    value = col("value")
    pattern = when(
        value.contains("9"), regexp_replace(value, r"\p{L}+", "a")
    ).otherwise(value)
    # Mask digits first to reduce cardinality, then normalise only the distinct values.
    return (
        lines.withColumn("line", translate("line", "012345678", "999999999"))
        .select(
            "file_id", posexplode(split_at_separator(col("line"))).alias("at", "value")
        )
        .groupBy("file_id", (col("at") + 1).alias("position"), value)
        .count()
        .withColumn("value", _normalise_field(value))
        .groupBy(*_COLUMN_KEY, pattern.alias("shape"))
        .agg(F.sum("count").alias("count"))
    )


def _assign_fields_by_vote(pattern_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each column the `field` with the most `votes`, learning from the labelled columns."""
    field_counts = (
        pattern_counts.join(labels, _COLUMN_KEY)
        .groupBy("shape", "field")
        .agg(F.sum("count").alias("cells"))
    )
    share = col("cells") / F.sum("cells").over(Window.partitionBy("shape"))
    # The collected list is bounded: a pattern has at most one entry for each of the nine fields.
    field_weights = (
        field_counts.withColumn("share", share)
        .groupBy("shape")
        .agg(collect_list(struct("field", "share")).alias("ballot"))
    )
    votes = (
        LookupTable(field_weights, "shape")
        .join_to(pattern_counts)
        .select(*_COLUMN_KEY, "count", inline("ballot"))
        .groupBy(*_COLUMN_KEY, "field")
        .agg(F.sum(col("count") * col("share")).alias("votes"))
    )
    return top_n_per_key(votes, _COLUMN_KEY, [desc("votes"), "field"], 1).drop("rank")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the expected columns."""
    return classify_headers(tables.order_feed(spark, data_dir))


def infer_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a mapping from columns to order fields for each file in the feed."""
    return infer_layouts(tables.order_feed(spark, data_dir))
