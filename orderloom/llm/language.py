"""Language identification with a byte-level recurrent network.

Each text is processed in full, in consecutive windows. The network predicts language probabilities
for every byte, and their mean over letter bytes gives the document's probabilities. The per-byte
labels show where a text switches language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from orderloom.llm import gru, tables
from orderloom.llm.tasks import unique_column_name, make_text_udf, whole_text
from orderloom.operators.dedup import dedup_earliest

UNDETERMINED = "und"

_LETTER = r"\pL"
_WINDOW_BYTES = 48
_EXCERPT_BYTES = 4 * _WINDOW_BYTES
_INFERENCE_BATCH_SIZE = 1536
_TRAINING_BATCH_SIZE = 64
_PASSAGES_SCHEMA = "array<struct<lang: string, start: long, end: long>>"
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: gru.Network

    def pooled_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return a (text, language) probability array. Rows sum to 1 for texts with a letter."""
        windows, text_indices = _split_into_windows(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_slice, batch in _iter_window_batches(windows):
            byte_probs = gru.predict_label_probabilities(self.network, batch)
            byte_probs *= _may_be_letter(batch)[:, None]
            np.add.at(sums, text_indices[batch_slice], byte_probs.sum(axis=0).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
        if self.languages and valid_indices.size:
            probs = self.pooled_probabilities(
                texts.take(valid_indices).cast(pa.binary()).to_pylist()
            )
            predictions[valid_indices] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[valid_indices] = probs.max(axis=1).round(5)
        columns = [pa.array(predictions, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def character_labels(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield, for each text, the most likely language index at every character's first byte."""
        windows, text_indices = _split_into_windows(texts)
        labels = np.empty(windows.shape, np.int16)
        for batch_slice, batch in _iter_window_batches(windows):
            labels[batch_slice] = (
                gru.predict_label_probabilities(self.network, batch).argmax(axis=1).T
            )
        for text, first_window in zip(
            texts, np.searchsorted(text_indices, np.arange(len(texts)))
        ):
            is_char_start = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
            yield labels[first_window:].ravel()[: len(text)][is_char_start]

    def passages(self, texts: pa.StringArray, min_chars: int) -> pa.ListArray:
        results = [[] for _ in range(len(texts))]
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
        if self.languages and valid_indices.size:
            encoded_texts = texts.take(valid_indices).cast(pa.binary()).to_pylist()
            for row_idx, labels in zip(
                valid_indices, self.character_labels(encoded_texts)
            ):
                runs = _smooth_label_runs(labels, min_chars)
                results[row_idx] = [
                    (self.languages[label], start, end) for label, start, end in runs
                ]
        return pa.array(results, _PASSAGES_ARROW_TYPE)


def _smooth_label_runs(
    labels: np.ndarray, min_length: int
) -> list[tuple[int, int, int]]:
    """Segment labels into (label, start, end), switching only at runs of at least `min_length`."""
    starts = np.flatnonzero(np.append(True, labels[1:] != labels[:-1]))
    starts = starts[np.diff(starts, append=len(labels)) >= min_length]
    if not starts.size:
        return [(np.bincount(labels).argmax(), 0, len(labels))]
    starts = starts[np.diff(labels[starts], prepend=-1) != 0]
    boundaries = starts[1:].tolist()
    return list(zip(labels[starts], [0, *boundaries], [*boundaries, len(labels)]))


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as space-padded, fixed-length windows, plus each window's text index."""
    padded = [
        text + b" " * (_WINDOW_BYTES - len(text) % _WINDOW_BYTES) for text in texts
    ]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(text) // _WINDOW_BYTES for text in padded]
    )
    return _to_input_bytes(padded).reshape(-1, _WINDOW_BYTES), text_indices


def _iter_window_batches(windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and the transposed windows of each inference batch."""
    for offset in range(0, len(windows), _INFERENCE_BATCH_SIZE):
        batch_slice = slice(offset, offset + _INFERENCE_BATCH_SIZE)
        yield batch_slice, np.ascontiguousarray(windows[batch_slice].T)


def _to_input_bytes(texts: list[bytes]) -> np.ndarray:
    """Concatenate texts into a byte array, lowercasing A-Z so the model ignores ASCII case."""
    return np.frombuffer(b"".join(texts).lower(), np.uint8)


def _may_be_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask that is 1 for lowercased ASCII letters and all non-ASCII bytes, otherwise 0."""
    return ((data >= 0x80) | (data >= ord("a")) & (data <= ord("z"))).astype(np.float32)


def fit_language_model(
    docs: DataFrame,
    max_per_language: int = 1000,
    max_documents: int = 100_000,
    units: int = 12,
    steps: int = 150,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the `text` and `lang` of a bounded, hash-based sample of documents.

    The sample has up to `max_per_language` documents per language and `max_documents` in total, and
    takes 192 bytes from a random offset in each. Rows with a null `lang` or no letters are skipped;
    if none remain, the model has no languages. The default `units` and `steps` suit a small number
    of languages.
    """
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    text_bytes = whole_text("text").cast("binary")
    start = (
        pmod(sample_hash, greatest(octet_length("text") - _EXCERPT_BYTES + 1, lit(1)))
        + 1
    )
    excerpt = substring(text_bytes, start.cast("int"), _EXCERPT_BYTES).alias("excerpt")
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    # Bucket each language and keep the lowest hash per bucket, so no task gets an entire language.
    bucket = pmod("draw", max_per_language)
    excerpts = labelled.select("lang", sample_hash.alias("draw"), excerpt).withColumn(
        "slot", bucket
    )
    sample = (
        dedup_earliest(excerpts, ["slot", "lang"], ["draw"])
        .orderBy("slot", "lang")
        .select("lang", "excerpt")
        .take(max_documents)
    )

    sample_langs = np.array([row.lang for row in sample], object)
    languages, labels = np.unique(sample_langs, return_inverse=True)
    rng = np.random.default_rng(seed)
    network = gru.initialise_network(len(languages), units, rng)
    data = _to_input_bytes([row.excerpt.ljust(_EXCERPT_BYTES) for row in sample])
    max_offsets = np.array([max(0, len(row.excerpt) - _WINDOW_BYTES) for row in sample])

    def sample_batch() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample a batch of random windows, with equal probability for each language."""
        sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)
        indices = rng.choice(len(sample), _TRAINING_BATCH_SIZE, p=sampling_probs)
        starts = indices * _EXCERPT_BYTES + rng.integers(max_offsets[indices] + 1)
        windows = data[np.arange(_WINDOW_BYTES)[:, None] + starts]
        return windows, labels[indices], _may_be_letter(windows) / windows.size

    if len(languages) > 1:
        gru.train(network, sample_batch, steps)
    return LanguageModel(languages.tolist(), network)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    return make_text_udf(
        spark, model.predict, "struct<lang_pred: string, score: double>"
    )("text")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score`, using only `text` and without a shuffle.

    Null texts and texts without letters get `und` with a score of 0, as do all texts if the model
    has no languages. Ties are broken alphabetically. All rows are preserved, including duplicates,
    and existing columns with either name are replaced.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def label_passages(
    docs: DataFrame, model: LanguageModel, min_chars: int = 100
) -> DataFrame:
    """Add or replace `passages`, segmenting each full `text` by language without a shuffle.

    A passage has a `lang`, plus `start` and exclusive `end` offsets in code points. A new passage
    begins where `min_chars` consecutive characters share a different label; a text with no run that
    long gets its most frequent label. `und` texts have no passages. All rows are preserved,
    including duplicates.
    """
    passages_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: model.passages(texts, min_chars),
        _PASSAGES_SCHEMA,
    )
    return docs.withColumn("passages", passages_udf("text"))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop documents that are `und` or score below `min_score`, and fill in each missing `lang`.

    If the model had no labelled training data, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER))
    prediction_col = unique_column_name(docs, "prediction")
    # The explode stops Spark from inlining the UDF into the filter and evaluating it twice.
    predicted = docs.withColumn(
        prediction_col, explode(array(_predict_language(docs.sparkSession, model)))
    )
    language = col(prediction_col).lang_pred
    score = col(prediction_col).score
    filtered = predicted.filter((language != UNDETERMINED) & (score >= min_score))
    return filtered.withColumn("lang", coalesce("lang", language)).drop(prediction_col)


def is_held_out() -> Column:
    """Return true for ids in the deterministic 25% holdout set, and false for other or null ids."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the holdout set."""
    docs = tables.read_documents(spark, data_dir)
    predicted = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predicted.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
