"""Tests for the keyed store: upserts, bucket pruning, retention and transactions."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderloom import settings
from orderloom.schemas import LONG, TEXT, struct_of
from orderloom.sources.store import Store, Table, _buckets_of
from tests.support import assert_rows, configured, make_df

VALUES_TABLE = Table("values", struct_of(name=TEXT, value=LONG), ("name",))
OTHER_TABLE = Table("others", VALUES_TABLE.schema, ("name",))


def create_values_df(spark, num_rows: int, value: int = 0):
    return spark.range(num_rows).select(
        col("id").alias("name"), lit(value).alias("value")
    )


def extract_bucket_partitions(paths) -> set[str]:
    return {bucket for path in paths for bucket in re.findall(r"bucket=\d+", path)}


def test_upserts_match_reference_dict_across_bucket_splits(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    large_batch = {str(i): i for i in range(6000)}
    # A value of None deletes its key.
    batches = [
        {"a": 1, None: 1},
        {"a": None},
        large_batch,
        {"7": None, None: 2},
        {"a": 3},
    ]
    expected = {}
    for batch in batches:
        with configured(
            spark, {settings.BUCKET_BYTES_SETTING: 3000}
        ), store.transaction() as transaction:
            batch_df = make_df(spark, batch.items(), VALUES_TABLE.schema)
            transaction.upsert(VALUES_TABLE, batch_df, delete=col("value").isNull())
        expected = {
            name: value
            for name, value in (expected | batch).items()
            if value is not None
        }
        assert_rows(store.read(VALUES_TABLE), expected.items())
    active_files = store.read(VALUES_TABLE).inputFiles()
    assert len(extract_bucket_partitions(active_files)) > VALUES_TABLE.first_buckets
    assert not any(
        f"{unused_dir}/" in path
        for unused_dir in store.unused_folders()
        for path in active_files
    )


def test_small_batch_reads_and_rewrites_only_affected_buckets(spark, tmp_path, capsys):
    table = Table("values", VALUES_TABLE.schema, ("name",), 64)
    store = Store(spark, str(tmp_path))
    with store.transaction() as transaction:
        transaction.replace(table, create_values_df(spark, 5000))
    files_before = set(store.read(table).inputFiles())
    with store.transaction() as transaction:
        matched_df = transaction.read(table, among=create_values_df(spark, 10))
        assert_rows(matched_df, [(str(i), 0) for i in range(10)])
        transaction.upsert(table, create_values_df(spark, 10, value=1))
    updated_df = store.read(table)
    assert len(extract_bucket_partitions(files_before)) == 64
    assert len(extract_bucket_partitions(matched_df.inputFiles())) <= 10
    assert extract_bucket_partitions(
        files_before ^ set(updated_df.inputFiles())
    ) == extract_bucket_partitions(matched_df.inputFiles())
    assert updated_df.agg(count("*"), F.sum("value")).first() == (5000, 10)
    updated_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_bucket_lookup_is_recomputed_only_after_split(spark, tmp_path):
    table = Table("values", VALUES_TABLE.schema, ("name",), 2)
    store = Store(spark, str(tmp_path))
    initial_values = {None: 1, **{str(i): 1 for i in range(50)}}
    batch_df = make_df(spark, [(None, 2), ("7", 3), ("7", 4), ("new", 5)], table.schema)
    lookup_patch = mock.patch("orderloom.sources.store._buckets_of", wraps=_buckets_of)
    with store.transaction() as transaction, lookup_patch as lookup_spy:
        transaction.replace(table, make_df(spark, initial_values.items(), table.schema))
        for expected_calls, bucket_bytes in enumerate((500, 2**20), 1):
            combined_df = transaction.read(table, among=batch_df).union(batch_df)
            totals_df = combined_df.groupBy("name").agg(F.sum("value").alias("value"))
            with configured(spark, {settings.BUCKET_BYTES_SETTING: bucket_bytes}):
                transaction.upsert(table, totals_df, among=batch_df)
            assert lookup_spy.call_count == expected_calls
    assert_rows(
        store.read(table), (initial_values | {None: 5, "7": 15, "new": 10}).items()
    )


def test_retention_expires_only_folders_written_by_current_run(spark, tmp_path):
    with Store(spark, str(tmp_path)).transaction() as transaction:
        transaction.replace(VALUES_TABLE, create_values_df(spark, 1))
    (previous_run_dir,) = (tmp_path / "values").iterdir()
    store = Store(spark, str(tmp_path), kept_commits=2)
    for value in range(4):
        with store.transaction() as transaction:
            transaction.upsert(VALUES_TABLE, create_values_df(spark, 1, value))
    assert_rows(store.read(VALUES_TABLE), [("0", 3)])
    assert len(list((tmp_path / "values").iterdir())) == 3
    assert str(previous_run_dir) in store.unused_folders()


def test_aborted_transaction_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction() as transaction:
        transaction.replace(
            VALUES_TABLE, make_df(spark, [("a", 1)], VALUES_TABLE.schema)
        )
    with pytest.raises(InterruptedError), store.transaction() as transaction:
        transaction.upsert(
            VALUES_TABLE, make_df(spark, [("a", 2)], VALUES_TABLE.schema)
        )
        transaction.upsert(OTHER_TABLE, make_df(spark, [("b", 2)], VALUES_TABLE.schema))
        raise InterruptedError
    assert_rows(store.read(VALUES_TABLE), [("a", 1)])
    assert_rows(store.read(OTHER_TABLE), [])


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.transaction() as slow_transaction:
        slow_transaction.notes["writer"] = "slower"
        with store.transaction() as fast_transaction:
            fast_transaction.notes["writer"] = "faster"
    assert store.snapshot().notes == {"writer": "faster"}
