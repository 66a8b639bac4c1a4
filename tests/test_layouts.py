"""Tests that layout inference identifies fields in files with reordered columns."""

from orderloom.audits import layouts
from orderloom.schemas import ORDER_FIELDS
from orderloom.sources import tables
from tests.support import HEADER, to_csv_lines, assert_rows, make_feed_df


def test_infers_fields_for_reordered_columns(spark, sample_dir):
    # These orders are not in the feed, so the model cannot have memorised them.
    orders = tables.order_snapshot(spark, sample_dir).orderBy("order_id").take(120)
    standard_fields = list(ORDER_FIELDS)
    reversed_fields = list(reversed(ORDER_FIELDS))
    swapped_fields = ["order_id", "order_date", "category", "status", "amount", "qty"]

    def select_fields(fields):
        return [[order[name] for name in fields] for order in orders]

    files = {
        -1: (
            standard_fields,
            to_csv_lines([standard_fields, *select_fields(standard_fields)]),
        ),
        -2: (reversed_fields, to_csv_lines(select_fields(reversed_fields))),
        -3: (
            swapped_fields,
            to_csv_lines([standard_fields[:6], *select_fields(swapped_fields)]),
        ),
        -4: (
            swapped_fields,
            to_csv_lines([list("uvwxyz"), *select_fields(swapped_fields)], ";"),
        ),
        -5: (standard_fields, ["\N{BOM}" + HEADER]),
    }
    test_feed_df = make_feed_df(
        spark, {file_id: lines for file_id, (_, lines) in files.items()}
    )
    layouts_df = layouts.infer_layouts(
        tables.order_feed(spark, sample_dir).union(test_feed_df)
    )
    assert_rows(
        layouts_df.filter("file_id < 0").select(
            "file_id", "position", "proposed_field", "has_header", "misread"
        ),
        [
            (
                file_id,
                idx + 1,
                name,
                file_id != -2,
                file_id == -4 or name != standard_fields[idx],
            )
            for file_id, (fields, _) in files.items()
            for idx, name in enumerate(fields)
        ],
    )


def test_assigns_each_field_at_most_once_per_edge_case_file(spark, odd_dir, empty_dir):
    rows = layouts.infer_file_layouts(spark, odd_dir).collect()
    feed_rows = tables.order_feed(spark, odd_dir).collect()
    assert {row.file_id for row in rows} == {row.file_id for row in feed_rows}
    assignments = [
        (row.file_id, row.proposed_field) for row in rows if row.proposed_field
    ]
    assert len(assignments) == len(set(assignments))
    assert all(row.confidence is None or 0.5 <= row.confidence <= 1 for row in rows)
    assert layouts.infer_file_layouts(spark, empty_dir).collect() == []
