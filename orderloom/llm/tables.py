"""Readers for corpus tables (`<name>.parquet` in a single data directory) and tokenizer files."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import Folder

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

_SMALL_TABLE_BYTES_PER_CORE = 8 * 2**20


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if a few small input files would leave cores idle."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    has_few_files = len(df.inputFiles()) < num_cores
    if (
        has_few_files
        and Folder(spark, path).size() < num_cores * _SMALL_TABLE_BYTES_PER_CORE
    ):
        return df.repartition(num_cores)
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return _read_table(spark, data_dir, "documents")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dense embedding vectors: `vec_id` and `embedding`."""
    return _read_table(spark, data_dir, "embeddings")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, one row per turn: `conv_id`, `turn`, `role` and `text`."""
    return _read_table(spark, data_dir, "conversations")


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under the `TOKENIZER_DIR` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's bytes. The broadcast size is independent of the corpus size."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())
