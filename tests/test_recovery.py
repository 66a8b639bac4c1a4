"""Tests for recovering orders from multiline records and files with nonstandard layouts."""

import csv

import pytest

from orderloom.audits.layouts import infer_layouts
from orderloom.jobs import recovery
from orderloom.operators.parse import drop_malformed, parse_lines
from orderloom.plans.feed import drop_headers, read_feed_lines, rejected_lines
from orderloom.schemas import ORDER_FEED, ORDER_FIELDS
from orderloom.sources import tables
from tests.support import HEADER, to_csv_lines, assert_rows, make_feed_df, make_df


def parse_well_formed_lines(lines_df):
    return drop_malformed(parse_lines(lines_df)).select(
        "file_id", "line_no", *ORDER_FIELDS
    )


def test_reassembles_only_valid_multiline_records(spark):
    # Synthetic data: every unclosed quote is intentional.
    files = {
        1: [HEADER, 'a,,Paid,Books,1,2,"A,', 'B",true,Expedited'],
        2: [HEADER, 'b,,Paid,"12"" vinyl', '",3,4'],
        3: [HEADER, 'c,,Paid,Books,1,2,"stray', 'an order,,Paid,12",1,2'],
        4: [
            HEADER,
            'd,,Paid,Books,1,2,"closed"',
            'B",true',
            'e,,Paid,Books,1,2,"cut off',
        ],
        5: [HEADER, "", "", "", 'in another file",true'],
        6: [HEADER, 'f,,Paid,Books,no number,2,"A,', 'B"'],
        7: [HEADER, 'g,,Paid,Books,1,2,"A', "", 'the ""B"" code', 'C",true'],
        8: [HEADER, 'h,,Paid,"Home', 'Garden",1,2,"A', 'B"'],
        9: [HEADER, 'i,,Paid,Books,1,2,"stray', "an order,,Paid,Books,1,2", 'B",true'],
    }
    assert_rows(
        recovery.reassemble_multiline_records(drop_headers(make_feed_df(spark, files))),
        [
            (1, 2, "a", "", "Paid", "Books", 1, 2.0, "A,\nB", "true", "Expedited"),
            (2, 2, "b", "", "Paid", '12" vinyl', 3, 4.0, "", "False", ""),
            (
                7,
                2,
                "g",
                "",
                "Paid",
                "Books",
                1,
                2.0,
                'A\n\nthe "B" code\nC',
                "true",
                "",
            ),
            (8, 2, "h", "", "Paid", "Home\nGarden", 1, 2.0, "A\nB", "False", ""),
        ],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_reassembled_records_match_csv_reader(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines_df = read_feed_lines(spark, data_dir)
    lines_by_key = {(row.file_id, row.line_no): row.line for row in lines_df.collect()}
    rejected_keys = {
        (row.file_id, row.line_no) for row in rejected_lines(lines_df).collect()
    }
    reassembled = []
    for (file_id, line_no), line in lines_by_key.items():
        fragments = [line]
        while (file_id, line_no + len(fragments)) in rejected_keys and '"' in line:
            fragments.append(lines_by_key[file_id, line_no + len(fragments)])
        reader = csv.reader([*fragments, ""])
        next(reader)
        if 1 < reader.line_num <= len(fragments):
            after_quote = (
                fragments[reader.line_num - 1].replace('""', "").partition('"')[2]
            )
            if after_quote[:1] in ("", ","):
                reassembled.append(
                    (file_id, line_no, "\n".join(fragments[: reader.line_num]))
                )
    assert reassembled or folder != "sample_dir"
    expected = parse_well_formed_lines(
        make_df(spark, reassembled, ORDER_FEED)
    ).collect()
    assert_rows(recovery.rejoin_broken_records(spark, data_dir), expected)


def test_recovers_original_orders_from_nonstandard_layouts(spark, sample_dir):
    orders = tables.order_snapshot(spark, sample_dir).orderBy("order_id").take(120)
    standard_fields = list(ORDER_FIELDS)
    reversed_fields = list(reversed(ORDER_FIELDS))

    def select_values(fields):
        return [[order[name] for name in fields] for order in orders]

    first_line, *remaining_lines = to_csv_lines(select_values(standard_fields))
    files = {
        -1: to_csv_lines([standard_fields, *select_values(standard_fields)]),
        -2: ["\N{BOM}" + first_line, *remaining_lines],
        -3: to_csv_lines([standard_fields, *select_values(reversed_fields)]),
        -4: to_csv_lines([reversed_fields, *select_values(reversed_fields)], ";"),
    }
    feed_df = tables.order_feed(spark, sample_dir).union(make_feed_df(spark, files))
    recovered_df = recovery.read_by_layout(feed_df, infer_layouts(feed_df)).filter(
        "file_id < 0"
    )
    originals = (
        parse_well_formed_lines(make_feed_df(spark, {-1: files[-1]}))
        .select(*ORDER_FIELDS)
        .collect()
    )
    assert_rows(
        recovered_df.drop("line_no"),
        [(file_id, *order, True) for file_id in (-2, -3, -4) for order in originals],
    )


def test_layout_without_order_id_is_flagged_as_unrecovered(spark):
    feed_df = make_feed_df(spark, {1: ["2;5.5"], 2: ["2;5.5;a"]})
    field_positions = [
        (1, 1, "qty"),
        (1, 2, "amount"),
        (2, 1, "qty"),
        (2, 2, "amount"),
        (2, 3, "order_id"),
    ]
    layouts_df = make_df(
        spark, field_positions, "file_id long, position int, proposed_field string"
    ).selectExpr("*", "';' AS separator", "true AS misread", "false AS has_header")
    recovered_df = recovery.read_by_layout(feed_df, layouts_df).select(
        "file_id", "order_id", "recovered"
    )
    assert_rows(recovered_df, [(1, None, False), (2, "a", True)])


def test_edge_case_files_yield_at_most_one_order_per_line(spark, odd_dir, empty_dir):
    rows = recovery.recover_misread_files(spark, odd_dir).collect()
    assert 0 < len(rows) == len({(row.file_id, row.line_no) for row in rows})
    assert all((None not in tuple(row)) == row.recovered for row in rows)
    assert recovery.recover_misread_files(spark, empty_dir).collect() == []
