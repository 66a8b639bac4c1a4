"""Read and write a tokenized corpus as ORC files sorted by document ID.

    <path>/tokens/   one row per document: doc_id, shard, offset, n_tokens, ids
    <path>/shards/   one row per shard: shard, shard_start

Token IDs are stored as run-length encoded integers. Each stripe can be read by a separate task, and
row indexes with Bloom filters on `doc_id` let lookups skip most of the data. `shards` is written
last, so a directory without it is an incomplete write and cannot be read.
"""

import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, spark_partition_id, xxhash64

from orderloom.llm import tables
from orderloom.llm.byte_pairs import batch_encoder
from orderloom.llm.tasks import distribute_package, split_text_batch, whole_text
from orderloom.operators.skew import broadcast_if_small
from orderloom.sources.scratch import new_scratch_path

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start long"
_SLICE_BYTES = 8 * 2**20

_ORC_OPTIONS = {
    "compression": "zstd",
    # This format version uses the more compact RLEv2 integer encoding.
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # Each row is a full document, so a stripe fills up well before the default 5,000-row check.
    "orc.rows.between.memory.checks": "1000",
}


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int = 0,
    stripe_bytes: int = 16 * 2**20,
) -> None:
    """Encode each `text` with a `tokenizers` file, append `eos_token_id` and write the token IDs.

    `path` must not contain output from a previous run. All rows are written, including duplicates.
    A null or empty text produces only the EOS token. Null document IDs sort first, and rows with
    the same ID are ordered by text hash. Other columns are ignored, and an empty input produces
    files with no rows.

    The text is shuffled once to range-partition by document ID. Each partition becomes one shard.
    """
    spark = docs_df.sparkSession
    distribute_package(spark)
    tokenizer = tables.broadcast_tokenizer(spark, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = batch_encoder(tokenizer.value)
        tokens_written = 0
        for batch in batches:
            for texts in split_text_batch(batch["text"], _SLICE_BYTES):
                rows = batch[: len(texts)]
                batch = batch[len(texts) :]
                token_ids = _append_end_token(encoder.encode(texts), eos_token_id)
                offsets = tokens_written + token_ids.offsets.to_numpy().astype(np.int64)
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    [
                        rows["doc_id"],
                        rows["shard"],
                        offsets[:-1],
                        np.diff(offsets),
                        token_ids,
                    ],
                    ["doc_id", "shard", "offset", "n_tokens", "ids"],
                )

    sort_keys = ["doc_id", xxhash64("text")]
    (
        docs_df.select(col("doc_id").cast("long"), whole_text("text").alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", spark_partition_id())
        .mapInArrow(encode_shard, _TOKENS_SCHEMA)
        .write.options(**_ORC_OPTIONS)
        .option("orc.stripe.size", stripe_bytes)
        .orc(f"{path}/tokens")
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    (
        _read_tokens(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select("shard", (cumulative_tokens - col("n_tokens")).alias("shard_start"))
        .write.orc(f"{path}/shards")
    )


def _append_end_token(token_ids: pa.ListArray, eos_token_id: int) -> pa.ListArray:
    offsets = token_ids.offsets.to_numpy()
    values = np.insert(token_ids.values.to_numpy(), offsets[1:], eos_token_id)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), values
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids`, optionally filtered to `doc_ids`.

    `start` is the document's global token offset. Filters on `doc_id` are pushed down to the ORC
    statistics and Bloom filters.
    """
    shards_df = broadcast_if_small(
        spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")
    )
    tokens_df = _read_tokens(spark, path)
    if doc_ids is not None:
        tokens_df = tokens_df.filter(col("doc_id").isin(list(doc_ids)))
    start = (col("shard_start") + col("offset")).alias("start")
    return tokens_df.join(shards_df, "shard").select("doc_id", start, "n_tokens", "ids")


def checksum(token_ids: Column | str) -> Column:
    """Compute the CRC-32 of token IDs encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def crc32(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<u4")
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return crc32(token_ids)


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    path = new_scratch_path(spark, "token_files")
    tokenizer_path = tables.tokenizer_path(tables.BYTE_PAIR_FILE)
    write_token_files(tables.read_documents(spark, data_dir), path, tokenizer_path)
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )
