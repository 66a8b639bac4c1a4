"""The transducer's token counts match the encoding lengths from the `tokenizers` library."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from orderloom.llm import tables, token_counts, transducer
from tests.llm.support import (
    make_edge_case_texts,
    make_documents_df,
    make_edge_case_documents_df,
    get_executed_plan,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def path() -> str:
    return tables.tokenizer_path(tables.BYTE_PAIR_FILE)


def reference_token_counts(path: str, texts: list[str]) -> list[int]:
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


def assert_token_counts(path: str, texts: list[str]) -> None:
    counting_transducer = transducer.CountingTransducer(Path(path).read_bytes())
    counts = token_counts.count_batch_tokens(counting_transducer, pa.array(texts))
    assert counts.to_pylist() == reference_token_counts(path, texts)


def test_counts_match_reference_on_edge_case_texts(path):
    assert_token_counts(path, make_edge_case_texts(2000))


def test_counts_match_reference_on_random_code_points(path):
    code_points = Random(0).sample([*range(0xD800), *range(0xE000, 0x32000)], 20_000)
    assert_token_counts(
        path, [f"a{chr(cp)}'s {chr(cp)}1  {chr(cp)}." for cp in code_points]
    )


def test_counts_are_unaffected_by_small_chunk_scan_and_table_sizes(path, monkeypatch):
    monkeypatch.setattr(token_counts, "_CHUNK_BYTES", 5)
    monkeypatch.setattr(token_counts, "_LOOK_BACK_BYTES", 2)
    monkeypatch.setattr(token_counts, "_CHUNKS_PER_SCAN", 50)
    monkeypatch.setattr(transducer, "_MAX_STATES", 100)
    monkeypatch.setattr(transducer, "_SLOT_BITS", 9)
    assert_token_counts(path, make_edge_case_texts()[:60])


def test_counts_match_reference_on_sample_documents(spark, sample_dir, path):
    docs = tables.read_documents(spark, sample_dir).collect()
    counts = reference_token_counts(path, [doc.text for doc in docs])
    expected = [
        (doc.doc_id, len(doc.text.encode()), n, n > 1024)
        for doc, n in zip(docs, counts)
    ]
    assert_rows(token_counts.document_token_counts(spark, sample_dir), expected)


def test_handles_edge_case_rows_and_empty_input(spark, path):
    docs_df = make_edge_case_documents_df(spark)
    counts_df = token_counts.count_tokens(docs_df, path)
    expected = reference_token_counts(
        path, [doc.text or "" for doc in docs_df.collect()]
    )
    assert_rows(counts_df.select("n_tokens"), zip(expected))
    assert "Exchange" not in get_executed_plan(counts_df)
    assert_rows(token_counts.count_tokens(docs_df.limit(0), path), [])


def test_limit_is_inclusive_and_invalid_utf8_is_replaced(spark, path):
    docs_df = make_documents_df(spark, [(1, "a b"), (2, "a b c")]).select("text")
    # Synthetic data: a byte that is not valid UTF-8.
    invalid_utf8_df = spark.range(1).select(lit(b"\xff").cast("string"))
    counts_df = token_counts.count_tokens(docs_df.union(invalid_utf8_df), path, limit=2)
    assert_rows(counts_df.drop("text"), [(3, 2, False), (5, 3, True), (3, 1, False)])


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(
            make_documents_df(spark, []), tables.tokenizer_path("word_bpe_49k.json")
        )
