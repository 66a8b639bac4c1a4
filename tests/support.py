"""Shared test helpers for building small inputs and comparing DataFrames."""

import csv
import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom import settings
from orderloom.schemas import ORDER_FEED, ORDER_FIELDS, ORDER_RECORDS
from orderloom.sources.files import Folder

HEADER = ",".join(ORDER_FIELDS)
START_TS = datetime(2024, 1, 1)

# Force the large-data code paths on small inputs: no broadcasts, a low hot-key threshold and
# multiple shuffle partitions.
LARGE_DATA_SETTINGS = {
    settings.BROADCAST_BYTES_SETTING: 0,
    settings.HOT_KEY_ROWS_SETTING: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 5,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def make_record(
    record_id: int, order_id: str | None, hour: float = 0, **overrides
) -> dict:
    """Build a valid record ingested `hour` hours after `START_TS`, then apply field overrides."""
    return {
        "record_id": record_id,
        "order_id": order_id,
        "order_date": "2024-01-01",
        "status": "Paid",
        "category": "Books",
        "qty": 1,
        "amount": 10.0,
        "promotion_ids": "",
        "is_b2b": "False",
        "ship_service_level": "Regular",
        "ingestion_ts": START_TS + timedelta(hours=hour),
    } | overrides


def _to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_records_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, ORDER_RECORDS)


def make_feed_df(spark: SparkSession, files: dict[int, list[str]]) -> DataFrame:
    rows = [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return make_df(spark, rows, ORDER_FEED)


def write_parquet_rows(
    path: Path, rows: Iterable[dict | tuple], schema: StructType
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def to_csv_lines(rows: Iterable[Iterable], delimiter: str = ",") -> list[str]:
    """Serialize rows with Python's CSV writer and return the lines."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator="\n").writerows(rows)
    return buffer.getvalue().split("\n")


def write_csv(path: Path, *lines: str, ending: str = "\n") -> str:
    """Write a CSV file with the standard header and no trailing newline."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(ending.join([HEADER, *lines]).encode())
    return str(path)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_at_commit(after: int = 0, committed: bool = False) -> Iterator[None]:
    """Simulate a crash once `after` commits have succeeded.

    Raise `InterruptedError` just before the next commit, or just after it if `committed` is true.
    """
    original_publish, calls = Folder.publish_text, []

    def publish_or_interrupt(folder: Folder, name: str, text: str) -> None:
        calls.append(name)
        if len(calls) <= after or committed:
            original_publish(folder, name, text)
        if len(calls) > after:
            raise InterruptedError

    with mock.patch.object(Folder, "publish_text", publish_or_interrupt):
        yield


@contextmanager
def parquet_writes() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames the block writes as Parquet, to scratch directories or to a store."""
    original_write = DataFrameWriter.parquet
    written_dfs = []

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield written_dfs


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.8e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(
    actual_df: DataFrame, expected: Iterable[tuple], tolerance: float = 0.0
) -> None:
    """Assert that rows match as multisets. Doubles must be equal unless `tolerance` is given."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} rows, {len(expected_rows)} expected)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, {len(expected_rows)} expected"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, tolerance: float = 0.0
) -> None:
    """Assert that column names, types and rows match a DuckDB query over the same tables."""
    expected = run_sql(sql, data_dir)
    schema = to_arrow_schema(actual_df.schema)
    assert (
        schema.names == expected.schema.names
    ), f"{schema.names} != {expected.schema.names}"
    assert (
        schema.types == expected.schema.types
    ), f"{schema.types} != {expected.schema.types}"
    assert_rows(actual_df, (row.values() for row in expected.to_pylist()), tolerance)
