"""Shared source, trigger and sink helpers for the streaming jobs.

No job sets a watermark, because corrections arrive months late and must not be dropped. Spark
replays the last micro-batch after a failure, so the batch id is committed along with its results.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.schemas import ORDER_RECORDS
from orderloom.settings import session_defaults
from orderloom.sources.files import Folder
from orderloom.sources.store import Store, Transaction

# Store metadata keys for the last committed micro-batch id (zero-based) and the stream id.
BATCH_METADATA_KEY = "micro_batch"
_STREAM_METADATA_KEY = "stream_id"
_CHECKPOINT_DIR = "_checkpoint"

# State grows with the data, so keep it off-heap in RocksDB and skip row counting on every write.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    If `every` is an interval such as `5 minutes`, the query runs until stopped; otherwise it
    processes the available input and terminates. `max_files` limits the files per micro-batch.
    """

    every: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = Pace()


def stream_records(spark: SparkSession, source: str, trigger_config: Pace) -> DataFrame:
    """Stream order records from the Parquet files that land under `source`."""
    reader = spark.readStream.schema(ORDER_RECORDS).option(
        "recursiveFileLookup", "true"
    )
    return reader.options(**file_source_options(trigger_config)).parquet(source)


def dedup_record_stream(records: DataFrame) -> DataFrame:
    """Deduplicate a stream by `record_id`, no matter how late or how often duplicates arrive.

    Streaming deduplication has no map-side step, so all duplicates from a retry loop would be
    shuffled to one task. To limit this skew, each Arrow batch is deduplicated first.
    """

    def dedup_arrow_batches(batches):
        import pyarrow.compute as pc

        for batch in batches:
            ids = batch["record_id"]
            yield batch.take(pc.index_in(pc.unique(ids), ids))

    return records.mapInArrow(dedup_arrow_batches, records.schema).dropDuplicates(
        ["record_id"]
    )


def file_source_options(trigger_config: Pace) -> dict[str, str]:
    """Build file source options. By default Spark would skip files with an old modification time."""
    options = {"maxFileAge": "36500d"}
    if trigger_config.max_files is not None:
        options["maxFilesPerTrigger"] = str(trigger_config.max_files)
    return options


def start(
    spark: SparkSession, writer: DataStreamWriter, target: str, trigger_config: Pace
) -> StreamingQuery:
    """Start a stream, or resume it from its checkpoint under `target`."""
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{target}/{_CHECKPOINT_DIR}").trigger(
        **trigger
    )
    with session_defaults(spark, _STATE_STORE_SETTINGS):
        return writer.start()


def start_store_stream(
    updates: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    target: str,
    trigger_config: Pace,
) -> StreamingQuery:
    """Write each micro-batch to the store at `target` exactly once, using `process_batch`.

    Fails if the checkpoint is missing, belongs to another stream, or is out of sync with the store,
    because resuming would lose or duplicate input.
    """
    spark = updates.sparkSession
    store = Store(spark, target)
    if store.snapshot().notes.get(_STREAM_METADATA_KEY) not in (
        None,
        _read_stream_id(spark, target),
    ):
        raise ValueError(
            f"{target} lacks the {_CHECKPOINT_DIR} of the stream that filled it"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as transaction:
            last_batch_id = transaction.notes.get(BATCH_METADATA_KEY, -1)
            if batch_id == last_batch_id:
                # Already committed, but Spark must still run the batch to update its state store.
                batch_df.write.format("noop").mode("append").save()
            elif batch_id == last_batch_id + 1:
                transaction.notes |= {
                    BATCH_METADATA_KEY: batch_id,
                    _STREAM_METADATA_KEY: _read_stream_id(spark, target),
                }
                process_batch(transaction, batch_df)
            else:
                raise ValueError(
                    f"{target} is at batch {last_batch_id}, its checkpoint at {batch_id}"
                )

    return start(
        spark,
        updates.writeStream.outputMode("update").foreachBatch(commit_batch),
        target,
        trigger_config,
    )


def _read_stream_id(spark: SparkSession, target: str) -> str | None:
    checkpoint = Folder(spark, f"{target}/{_CHECKPOINT_DIR}")
    if not checkpoint.has("metadata"):
        return None
    return json.loads(checkpoint.read_text("metadata"))["id"]
