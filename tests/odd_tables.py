"""Generate small random test tables with a high rate of edge cases. All data is synthetic."""

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from orderloom import schemas
from tests.support import HEADER, write_parquet_rows

SCHEMAS = {
    "order_records": schemas.ORDER_RECORDS,
    "order_feed": schemas.ORDER_FEED,
    "order_snapshot": schemas.ORDER_SNAPSHOT,
    "feed_files": schemas.FEED_FILES,
}

FIELD_VALUES = {
    "order_date": [
        *"2024-01-05|2024-2-29|03-31-24|01/04/2024|2023-02-05|2023-12-31|12-20-22".split(
            "|"
        )
        * 2,
        *"2024-01- 2|01-02-69|1-2-68|0001-01-01|9999-12-31|1582-10-10|\t2024-10-01 ".split(
            "|"
        ),
        *"2023-02-29|0000-01-01|12/31/2024|2024-01-01 10:00|n/a|".split("|"),
        None,
    ],
    "status": [
        *["Pending", "Paid", "Shipped", "Delivered"] * 2,
        *"PAID| shipped\xa0|delivered|on hold".split("|"),
        *"CANCELLED |Cancelled|Returned|shipped - lost|".split("|"),
        None,
    ],
    "category": [
        *["Books", "t-shirts"] * 4,
        *" BOOKS\x1f|Boks|Bok|Boaks|T-SHIRTS|men's 3d|12\" vinyl, used|игрушки|文房具|🎈 x|".split(
            "|"
        ),
        None,
    ],
    "qty": [*[1, 2, 3] * 5, 40, 5_000_000_000, 0, 0, -1, None],
    "amount": [
        *[10.0, 19.99, 2.675] * 5,
        *[
            0.125,
            0.004,
            0.3,
            1999.0,
            0.0,
            0.0,
            -0.0,
            -5.0,
            math.nan,
            math.inf,
            -math.inf,
            None,
        ],
    ],
    "promotion_ids": [
        *"||| |,|0|None|A|a|A,B| B ,A,,A|A,B,C,D,E|A,B,C,D|é,z|z,y|y,x".split("|"),
        None,
    ],
    "is_b2b": ["False", "false", "True", " TRUE ", "1", "yes", "", None],
    "ship_service_level": ["Regular", "Expedited", "EXPEDITED\t", "Express", "", None],
}

NUMBER_TEXTS = (
    " 2 |+2|0_002|2.0|2 .0|two|1e1|$4.50|€ 4,5|4,50|4.5d|-nan|1__0||" + "9" * 19
)
HEADERS = [
    HEADER,
    "\N{BOM}" + HEADER.upper(),
    HEADER + ",note",
    "order_id, order_date,status,category,qty,amount",
    "order_id,order_date,status,category,qty",
    'order_id,order_date,"category",status,qty,amount',
    HEADER.replace(",", ";"),
    "",
    "H1,2024-01-01,Paid,Books,1,5",
]
MALFORMED_LINES = [
    "",
    "  ",
    HEADER,
    'Q1,2024-01-01,Paid,"a"b"c,1,2,"open',
    'rest",True',
    "a,b,c,d,1",
]

# Batch, month and reporting period boundaries, plus a daylight saving time transition.
BASE_TIMESTAMPS = [
    datetime(2022, 12, 31, 23),
    datetime(2023, 4, 1),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 4, 1),
    datetime(2024, 7, 1),
    datetime(2025, 1, 1),
]
OFFSETS = [timedelta(hours=hours) for hours in (0, 0, 1, 2, 72)] + [
    timedelta(microseconds=-1),
    timedelta(hours=3, microseconds=1),
]


def _random_order(rng: Random) -> dict:
    """Generate one version of an order. About a third of all versions share a single hot key."""
    edge_case_id = rng.choice(["", " ", None, "007", "7", "o1", " O1\t"])
    order_id = rng.choices(["HOT", f"O{rng.randrange(150)}", edge_case_id], [6, 11, 1])[
        0
    ]
    return {"order_id": order_id} | {
        name: rng.choice(values) for name, values in FIELD_VALUES.items()
    }


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + rng.choice(OFFSETS)


def records(rng: Random) -> list[dict]:
    """Generate about 1,000 order records, including duplicate deliveries."""
    record_ids = rng.sample(range(-500, 5000), 900)
    rows = [
        {"record_id": record_id, "ingestion_ts": _random_timestamp(rng)}
        | _random_order(rng)
        for record_id in record_ids
    ]
    rows += rng.choices(rows, k=80) + [rows[0]] * 40
    rng.shuffle(rows)
    return rows


def _quote_field(field: str) -> str:
    return '"' + field.replace('"', '""') + '"'


def _random_csv_line(rng: Random, error_rate: float) -> str:
    if rng.random() < error_rate:
        return rng.choice(MALFORMED_LINES)
    fields = [
        "" if value is None else str(value) for value in _random_order(rng).values()
    ]
    if rng.random() < 2 * error_rate:
        fields[rng.choice([4, 5])] = rng.choice(NUMBER_TEXTS.split("|"))
    delimiter = ";" if rng.random() < error_rate else ","
    formatted_fields = [
        _quote_field(field) if delimiter in field or rng.random() < 0.1 else field
        for field in [*fields, "extra"][: rng.choice([6, 7, 8, 9, 9, 9, 10])]
    ]
    return delimiter.join(formatted_fields)


def make_file_contents(rng: Random) -> dict[int, list[str]]:
    """Generate lines per file, including a header-only file, two resends and a reordered copy."""
    contents = {
        file_id: [
            header,
            *(_random_csv_line(rng, error_rate) for _ in range(rng.randrange(20, 90))),
        ]
        for file_id, header, error_rate in zip(
            range(-1, 99, 4), HEADERS, [0.01, 0.15] * 5
        )
    }
    contents[100] = [HEADER]
    contents[2] = contents[101] = ["another header", *contents[7][1:]]
    contents[102] = [HEADER, *reversed(contents[7][1:])]
    return contents


def _make_feed_rows(contents: dict[int, list[str]], gaps: bool) -> list[tuple]:
    def get_line_no(file_id: int, index: int) -> int:
        return index * 5_000 if gaps and file_id % 3 == 2 else index

    return [
        (file_id, get_line_no(file_id, index), line)
        for file_id, lines in contents.items()
        for index, line in enumerate(lines, 1)
    ]


def _make_feed_file_rows(rng: Random, contents: dict[int, list[str]]) -> list[tuple]:
    line_counts = {
        file_id: len(lines) for file_id, lines in contents.items() if file_id != 3
    } | {999: 5}
    return [
        (
            file_id,
            f"inbox/orders_{file_id}.csv",
            rng.choice(["north", "south", " south", None]),
            _random_timestamp(rng),
            rng.choice([line_count, line_count, line_count + 1, line_count - 1, None]),
        )
        for file_id, line_count in line_counts.items()
    ]


def write(data_dir: Path, seed: int = 1, gaps: bool = True) -> str:
    """Write the four tables. With `gaps`, some files' line numbers are sparse and start above 1."""
    rng = Random(seed)
    contents = make_file_contents(rng)
    prior_orders = (
        _random_order(rng) | {"ingestion_ts": _random_timestamp(rng)}
        for _ in range(200)
    )
    snapshot = {
        row["order_id"]: row for row in prior_orders if row["order_id"] is not None
    }
    tables = {
        "order_records": records(rng),
        "order_feed": _make_feed_rows(contents, gaps),
        "order_snapshot": snapshot.values(),
        "feed_files": _make_feed_file_rows(rng, contents),
    }
    for name, rows in tables.items():
        write_parquet_rows(data_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write the four tables without rows."""
    for name, schema in SCHEMAS.items():
        write_parquet_rows(data_dir / f"{name}.parquet", [], schema)
    return str(data_dir)
