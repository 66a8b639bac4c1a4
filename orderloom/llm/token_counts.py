"""Exact token counting without materializing tokens.

Texts are split into fixed-size chunks regardless of token boundaries, and the transducer processes
all chunks in a batch in parallel. A chunk's *state map* maps each possible entry state to an exit
state and the number of tokens emitted. State maps compose associatively, so a parallel prefix scan
computes the cumulative count at every chunk in a logarithmic number of steps. One long text
therefore takes no more steps than many short ones.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from orderloom.llm import tables, transducer
from orderloom.llm.tasks import make_text_udf, whole_text
from orderloom.llm.transducer import END, START_STATE, WORD_START, CountingTransducer

_CHUNK_BYTES = 128
_CHUNKS_PER_SCAN = 8192
_LOOK_BACK_BYTES = 16
# State map keys are encoded as chunk * _CHUNK_KEY_STRIDE + state.
_CHUNK_KEY_STRIDE = 2**32


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, limit: int = 1024
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit`, computed from the full `text` without a shuffle.

    Counts match the `tokenizers` library for a byte-level tokenizer: no extra tokens are added, and
    a special token in the text counts as one. Null and empty texts count as 0. All rows are
    preserved, including duplicates, and existing columns with these three names are overwritten.
    """
    tokenizer = tables.broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
    transducer.validate_tokenizer_config(json.loads(tokenizer.value))
    token_count_udf = make_text_udf(
        docs_df.sparkSession,
        lambda texts: count_batch_tokens(transducer.compiled(tokenizer.value), texts),
        "long",
    )
    n_bytes = octet_length(whole_text("text")).cast("long")
    counts_df = docs_df.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count_udf("text")}
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def count_batch_tokens(fst: CountingTransducer, texts: pa.StringArray) -> pa.Int64Array:
    """Count tokens per text. Padding each text to a chunk boundary also resets the transducer."""
    marked_texts = map(fst.mark_specials, texts.cast(pa.binary()).to_pylist())
    padded_texts = [
        text + END * (_CHUNK_BYTES - len(text) % _CHUNK_BYTES) for text in marked_texts
    ]
    symbols = transducer.to_symbols(np.frombuffer(b"".join(padded_texts), np.uint8))
    chunks = symbols.reshape(-1, _CHUNK_BYTES)

    prefix_sums = np.zeros(len(chunks) + 1, np.int64)
    state = START_STATE
    for start in range(0, len(chunks), _CHUNKS_PER_SCAN):
        block = chunks[start : start + _CHUNKS_PER_SCAN]
        state = fst.make_room(state)
        counts, state = _prefix_scan(*_build_state_maps(fst, block, state), len(block))
        prefix_sums[start : start + len(counts)] = prefix_sums[start] + counts
    text_boundaries = np.cumsum([0, *map(len, padded_texts)]) // _CHUNK_BYTES
    return pa.array(np.diff(prefix_sums[text_boundaries]))


def _build_state_maps(
    fst: CountingTransducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build state maps as entry, exit and count arrays, with the first chunk's entry at index 0.

    Each map starts with one speculative state, predicted from the bytes just before its chunk, and
    is extended until it covers every exit state of the previous map. Predictions fail only inside
    words with a long repeating pattern. In that case, the missing state is added to all chunks of
    the word with the same prediction, to avoid propagating it one chunk at a time.
    """
    predicted_states, _ = fst.run(
        np.full(len(chunks) - 1, START_STATE), chunks[:-1, -_LOOK_BACK_BYTES:]
    )
    word_ids = np.cumsum((chunks[:-1] >= WORD_START).any(axis=1))
    signatures = np.append(-1, word_ids * _CHUNK_KEY_STRIDE + predicted_states)
    pending = np.arange(len(chunks)) * _CHUNK_KEY_STRIDE + np.append(
        initial_state, predicted_states
    )
    entries = exits = counts = np.empty(0, np.int64)
    while pending.size:
        for batch in np.split(
            pending, range(_CHUNKS_PER_SCAN, len(pending), _CHUNKS_PER_SCAN)
        ):
            chunk_ids, states = np.divmod(batch, _CHUNK_KEY_STRIDE)
            exit_states, emitted = fst.run(states, chunks[chunk_ids])
            entries = np.append(entries, batch)
            counts = np.append(counts, emitted)
            exits = np.append(exits, (chunk_ids + 1) * _CHUNK_KEY_STRIDE + exit_states)
        chunk_ids, states = np.divmod(
            np.setdiff1d(exits[exits < len(chunks) * _CHUNK_KEY_STRIDE], entries),
            _CHUNK_KEY_STRIDE,
        )
        candidate_entries = [
            np.flatnonzero(signatures == signature) * _CHUNK_KEY_STRIDE + missing_state
            for signature, missing_state in set(zip(signatures[chunk_ids], states))
        ]
        pending = np.setdiff1d(
            np.concatenate([entries[:0], *candidate_entries]), entries
        )
    return entries, exits, counts


def _prefix_scan(
    entries: np.ndarray, exits: np.ndarray, counts: np.ndarray, n_chunks: int
) -> tuple[np.ndarray, int]:
    """Return the cumulative token counts before each chunk and after the last, and the final state.

    Uses pointer jumping: each step composes every map with its successor, which doubles both the
    number of chunks a map spans and the number of known prefix sums.
    """
    nodes = np.union1d(entries, exits)
    entry_indices = np.searchsorted(nodes, entries)
    successor = np.arange(len(nodes))
    emitted = np.zeros(len(nodes), np.int64)
    successor[entry_indices], emitted[entry_indices] = (
        np.searchsorted(nodes, exits),
        counts,
    )
    path = entry_indices[:1]
    prefix_sums = np.zeros(1, np.int64)
    while len(path) <= n_chunks:
        path, prefix_sums = np.append(path, successor[path]), np.append(
            prefix_sums, prefix_sums + emitted[path]
        )
        successor, emitted = successor[successor], emitted + emitted[successor]
    return prefix_sums[: n_chunks + 1], int(nodes[path[n_chunks]] % _CHUNK_KEY_STRIDE)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    tokenizer_path = tables.tokenizer_path(tables.BYTE_PAIR_FILE)
    counts_df = count_tokens(tables.read_documents(spark, data_dir), tokenizer_path)
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")
