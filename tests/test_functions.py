"""Tests that column expressions match Python's string, number, date and CSV handling."""

import csv
import math
import sys
from datetime import datetime
from itertools import product
from random import Random

from pyspark.sql.functions import col, transform

from orderloom.functions import dates, delimited, money, numbers, text
from orderloom.functions.orders import promotion_codes
from tests.support import assert_rows, make_df


def assert_matches_reference(spark, values, data_type, column_fn, reference_fn):
    df = make_df(spark, enumerate(values), f"id long, value {data_type}")
    result_df = df.select("id", "value", column_fn(col("value")))
    assert_rows(
        result_df,
        ((id_, value, reference_fn(value)) for id_, value in enumerate(values)),
    )


def make_random_texts(alphabet, max_length, count=4000):
    rng = Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def none_on_error(parse):
    def try_parse(value):
        try:
            return parse(value)
        except ValueError:
            return None

    return try_parse


def test_whitespace_matches_python_isspace():
    spaces = [char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()]
    assert list(text.WHITESPACE) == spaces


def test_strip(spark):
    values = make_random_texts(
        text.WHITESPACE + "ab…à🎈\x00\N{ZERO WIDTH SPACE}\N{BOM}", 6
    )
    assert_matches_reference(spark, values, "string", text.strip, str.strip)


def test_title(spark):
    values = make_random_texts("abXY  -'_3/\t\n$\\éÜßİıǆǅŉﬁяЯ文🎈ª", 9)
    values += ["men's wear", "3d tv", "ELECTRÓNICA", "ΟΔΟΣ ΣΟΦΙΑΣ", "on hold", "Paid"]
    assert_matches_reference(
        spark, values, "string", lambda value: text.title(value, ["Paid"]), str.title
    )


def test_parse_integer(spark):
    values = make_random_texts("0012789+-_.eL", 5) + [
        str(2**63 - 1),
        str(-(2**63)),
        "0" * 40 + "7",
    ]
    assert_matches_reference(
        spark, values, "string", numbers.parse_integer, none_on_error(int)
    )


def test_parse_integer_returns_null_for_non_ascii_or_int64_overflow(spark):
    values = [str(2**63), str(-(2**63) - 1), "١٢", "1_" * 5000 + "1"]
    assert_matches_reference(
        spark, values, "string", numbers.parse_integer, lambda _: None
    )


def test_parse_float(spark):
    tokens = [
        "nan",
        "NaN",
        "inf",
        "INFINITY",
        "infinit",
        "1e999",
        "1e-999",
        "0x1p3",
        "1,5",
    ]
    values = make_random_texts("00159+-_..eEdf", 6, 20000) + [
        *map("".join, product(["", *"+-"], tokens))
    ]
    assert_matches_reference(
        spark, values, "string", numbers.parse_float, none_on_error(float)
    )


def test_round_to_cents(spark):
    rng = Random(0)
    prices = [rng.randint(-(10**6), 10**6) / 1000 for _ in range(20000)]
    values = [rng.randint(1, 50) * price for price in prices]
    values += [
        (rng.getrandbits(bits) + 0.5) / 100 for bits in range(1, 62) for _ in range(100)
    ]
    values += [2.675, 0.125, 0.005, 1.005, 5e-324, 1e308, math.inf, -math.inf, math.nan]
    assert_matches_reference(
        spark, values, "double", money.round_to_cents, lambda value: round(value, 2)
    )


def test_sum_money_is_exact_and_propagates_special_values(spark):
    groups = {
        "cents": [0.1] * 1000,
        "nan": [1.0, math.nan, math.inf],
        "infinite": [1.0, math.inf],
        "huge": [1.0, 1e300],
        "nothing": [None],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    grouped = make_df(spark, rows, "name string, value double").groupBy("name")
    expected = dict(
        cents=100.0, nan=math.nan, infinite=math.inf, huge=1e300, nothing=0.0
    )
    assert_rows(grouped.agg(money.sum_money("value")), expected.items())


def test_parse_day(spark):
    def reference_parse_day(value):
        candidates = (
            none_on_error(lambda fmt: datetime.strptime(value, fmt).date())(fmt)
            for fmt in ("%m-%d-%y", "%Y-%m-%d", "%d/%m/%Y")
        )
        return next(filter(None, candidates), None)

    parts = "0|00|2|02| 2|10|13|29|31|68|69|024|0000|0001|1582|1900|2024|+2024".split(
        "|"
    )
    values = [
        sep.join(triple).strip() for sep in "-/" for triple in product(parts, repeat=3)
    ]
    values += ["", "2024-01-01 10:00", "2024-01-01T", "2024-01", "1-2/2024"]
    assert_matches_reference(
        spark, values, "string", dates.parse_day, reference_parse_day
    )


def test_hours_between_ignores_daylight_saving(spark):
    start = datetime(2024, 3, 10, 1)
    end = datetime(2024, 3, 10, 2, 30)
    hours = dates.hours_between(
        dates.timestamp_ntz_literal(start), dates.timestamp_ntz_literal(end)
    )
    assert spark.range(1).select(hours).first()[0] == 1.5


def test_field_parsing_matches_csv_reader(spark):
    # The random lines are generated to stress-test malformed quoting.
    values = make_random_texts('ab,,;"" \\\x01\N{LINE SEPARATOR}', 12) + [
        '"' + 'a""' * 30000 + '",b'
    ]
    for delimiter in ",;":
        assert_matches_reference(
            spark,
            values,
            "string",
            lambda line: transform(
                delimited.split_raw(line, delimiter), delimited.unquote
            ),
            lambda line: next(csv.reader([line], delimiter=delimiter)) or [""],
        )


def test_promotion_codes(spark):
    df = make_df(spark, [(" b ,A,,b,\t,None",), (",",)], "promotion_ids string")
    assert_rows(df.select(promotion_codes()), [(["A", "None", "b"],), ([],)])
