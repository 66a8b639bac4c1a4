"""Near-duplicate document detection with SimHash (Charikar, 2002).

A text's fingerprint is the bitwise majority of the XXH64 hashes of its word shingles, including
repeated shingles. Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than
the shingle size is treated as a single shingle. A null text or one with no words gets fingerprint 0
and is clustered like any other. Groups are the connected components of the graph that links
fingerprints within the maximum Hamming distance.
"""

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from orderloom.llm import tables
from orderloom.llm.pigeonring import Ring, find_spanning_edges
from orderloom.llm.tasks import unique_column_name, make_text_udf
from orderloom.operators.components import connected_components
from orderloom.operators.dedup import top_n_per_key
from orderloom.operators.skew import salted_join
from orderloom.sources.scratch import materialize

_SEED = 42
# Long texts are processed in chunks that end on a word boundary.
_TEXT_CHUNK = re.compile(rb"(?s).{1,65536}\S*")


def near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id` (its group's minimum ID).

    Returns one row per input row, including duplicates. Rows that share an ID are grouped by their
    own text. The minimum ignores nulls, so `component_id` is null only if every ID in the group is
    null. Other columns are ignored. The text is read once and never shuffled.
    """
    fingerprints_df = _compute_fingerprints(docs_df, shingle_words)
    clusters_df = _cluster_fingerprints(fingerprints_df, max_distance)
    min_ids_df = clusters_df.groupBy("group").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labels_df = salted_join(
        clusters_df.select("fingerprint", "group"), min_ids_df, "group", "fingerprint"
    )
    hex_fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    labelled_df = salted_join(fingerprints_df, labels_df, "fingerprint", "row")
    return labelled_df.select("row.doc_id", hex_fingerprint, "component_id")


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each near-duplicate group, with all its columns.

    Null IDs sort last. Ties are broken by text hash and then arbitrarily, so exactly one row per
    group is kept.
    """
    key_col = unique_column_name(docs_df, "row")
    rank_col = unique_column_name(docs_df, "rank")
    clusters_df = _cluster_fingerprints(
        _compute_fingerprints(docs_df, shingle_words), max_distance
    )
    canonical_df = (
        clusters_df.groupBy("group").agg(F.min("first").alias(key_col)).select(key_col)
    )
    # Cast the key to the stored type here so the join needs no cast and reuses the window's shuffle.
    keyed_df = docs_df.withColumn(
        key_col, _row_key().cast(canonical_df.schema[key_col].dataType)
    )
    deduped_df = top_n_per_key(keyed_df, [key_col], ["doc_id"], 1, rank_col)
    return deduped_df.join(canonical_df, key_col).drop(key_col, rank_col)


def _row_key() -> Column:
    """Build a row key that handles duplicate or null IDs and sorts the preferred row first."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("hash")
    )


def _compute_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def simhash_batch(texts: pa.StringArray) -> pa.Array:
        fingerprints = (
            simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    fingerprint = make_text_udf(docs_df.sparkSession, simhash_batch, "long")("text")
    return materialize(
        docs_df.select(_row_key().alias("row"), fingerprint.alias("fingerprint"))
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Deduplicate and cluster fingerprints, returning each with its `first` row key and `group`."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("row").alias("first"))
    )
    components_df = connected_components(
        find_spanning_edges(distinct_df, Ring(max_distance))
    )
    group = coalesce("component", "fingerprint").alias("group")
    clusters_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize(clusters_df.select("fingerprint", "first", group))


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint of UTF-8 text."""
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _TEXT_CHUNK.finditer(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + chunk[0].lower().split()
        )
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return xxh64_intdigest(b" ".join(words), _SEED)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and group (4-word shingles, Hamming distance up to 4)."""
    return near_duplicate_groups(tables.read_documents(spark, data_dir))
