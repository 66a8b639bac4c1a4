"""Token files round-trip the reference tokenizer's IDs in order and support data skipping."""

import struct
import zlib
from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.sql.functions import col, md5, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from orderloom.llm import tables, token_files
from tests.llm.support import (
    make_edge_case_texts,
    make_documents_df,
    make_edge_case_documents_df,
)
from tests.support import LARGE_DATA_SETTINGS, assert_rows, configured


@pytest.fixture(scope="module")
def path() -> str:
    return tables.tokenizer_path(tables.BYTE_PAIR_FILE)


def reference_token_ids(path: str, texts: list[str]) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [[*encoding.ids, 0] for encoding in encodings]


def expected_token_rows(path: str, docs) -> list[tuple]:
    sequences = reference_token_ids(path, [text or "" for _, text in docs])
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (doc[0], offset, len(ids), ids)
        for doc, offset, ids in zip(docs, offsets, sequences)
    ]


def test_checksums_match_reference_on_sample_documents(spark, sample_dir, path):
    docs = sorted(
        tables.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    expected = [
        (*row, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *row, ids in expected_token_rows(path, docs)
    ]
    with configured(spark, LARGE_DATA_SETTINGS):
        assert_rows(token_files.stored_token_checksums(spark, sample_dir), expected)


@pytest.mark.parametrize("name", [tables.BYTE_PAIR_FILE, "word_bpe_49k.json"])
def test_edge_case_texts_round_trip_in_small_batches(spark, tmp_path, name):
    path = tables.tokenizer_path(name)
    docs = list(enumerate(make_edge_case_texts(1500)))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        token_files.write_token_files(
            make_documents_df(spark, reversed(docs)), str(tmp_path), path
        )
    assert_rows(
        token_files.read_token_files(spark, str(tmp_path)),
        expected_token_rows(path, docs),
    )


@pytest.mark.parametrize("limit", [100, 0], ids=["odd rows", "no rows"])
def test_edge_case_rows_and_empty_input_round_trip(spark, tmp_path, path, limit):
    docs_df = make_edge_case_documents_df(spark).limit(limit)
    token_files.write_token_files(docs_df, str(tmp_path), path)
    sorted_docs = (
        docs_df.orderBy("doc_id", xxhash64("text")).select("doc_id", "text").collect()
    )
    assert_rows(
        token_files.read_token_files(spark, str(tmp_path)),
        expected_token_rows(path, sorted_docs),
    )
    with pytest.raises(Exception, match="already exists"):
        token_files.write_token_files(docs_df, str(tmp_path), path)


def test_stripes_are_read_in_parallel_and_skipped_on_lookup(spark, tmp_path, path):
    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = token_files.read_token_files(spark, str(tmp_path), [doc_id])
        assert [row.doc_id for row in lookup_df.collect()] == [doc_id] * (
            doc_id % 2 == 0
        )
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    docs_df = spark.range(0, 40_000, 2).select("id", md5(col("id").cast("string")))
    with configured(spark, {"spark.sql.shuffle.partitions": 1}):
        token_files.write_token_files(
            docs_df.toDF("doc_id", "text"), str(tmp_path), path, 0, 100_000
        )
    (orc_path,) = tmp_path.glob("tokens/*.orc")
    assert (
        orc.ORCFile(orc_path).nstripes > 2
        and orc.ORCFile(orc_path).row_index_stride == 1000
    )

    split_settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.files.maxPartitionBytes": 100_000,
    }
    with configured(spark, split_settings):
        tokens_df = token_files.read_token_files(spark, str(tmp_path))
        assert tokens_df.select(spark_partition_id()).distinct().count() > 2
        assert 0 < count_scanned_rows(20_500) <= 1000
        # This ID is within the min/max statistics, so only a Bloom filter can rule it out.
        assert count_scanned_rows(20_501) == 0
