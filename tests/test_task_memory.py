"""Tests that per-task sort memory does not grow with table size."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from orderloom.jobs import compaction
from orderloom.plans.records import dedup_records, enriched_records
from orderloom.schemas import CLEAN_RECORDS, PERIOD
from tests.support import assert_rows, configured, make_record, make_records_df

SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": 1,
    "spark.orderloom.sortRows": 100,
    "spark.orderloom.hotKeyRows": 50,
}


@pytest.mark.parametrize(
    "copies", [1, 1_000], ids=["few copies", "one record again and again"]
)
def test_deduplication_keeps_partition_size_bounded(spark, copies):
    unique_records = [
        make_record(record_id, f"order {record_id}")
        for record_id in [None, *range(2_000)]
    ]
    with configured(spark, SINGLE_PARTITION_CONF):
        deduped_df = dedup_records(
            make_records_df(
                spark,
                unique_records + unique_records[:40] + unique_records[-1:] * copies,
            )
        )
        assert_rows(deduped_df, make_records_df(spark, unique_records).collect())
        partition_sizes = deduped_df.groupBy(spark_partition_id()).count().collect()
    assert max(row_count for _, row_count in partition_sizes) < 150


def test_deduplication_skips_pre_shuffle_sort_with_few_duplicates(spark, capsys):
    with configured(spark, SINGLE_PARTITION_CONF):
        dedup_records(
            make_records_df(spark, [make_record(i % 490, "a") for i in range(500)])
        ).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Sort" not in pre_shuffle_plan


def test_compacted_files_are_written_unsorted(spark, tmp_path):
    records_df = enriched_records(
        make_records_df(spark, [make_record(1, "a"), make_record(2, "b")])
    )
    small_file_writer = records_df.select(CLEAN_RECORDS.names).write.option(
        "maxRecordsPerFile", 1
    )
    small_file_writer.mode("append").partitionBy(*PERIOD).parquet(str(tmp_path))
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    max_writers_by_path = {}

    def parquet_spy(writer, path):
        max_writers_by_path[path] = int(spark.conf.get(max_writers_key))
        original_parquet(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", parquet_spy):
        assert_rows(compaction.compact(spark, str(tmp_path)), [(2024, 1, 2, 1, True)])
    assert max_writers_by_path[str(tmp_path)] > 1
    assert spark.conf.get(max_writers_key, None) is None
