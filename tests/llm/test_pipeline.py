"""Tests for the corpus pipeline, running each stage on the output of the previous one."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from orderloom.llm import tables
from orderloom.llm.personal_data import find_spans
from orderloom.sources.scratch import materialize
from tests.llm.support import make_edge_case_documents_df
from tests.support import assert_rows


def run_stages(spark, docs_df) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, "unused"))
        )
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    return results


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, sample_dir):
    docs_df = tables.read_documents(spark, sample_dir)
    results = [docs_df, *run_stages(spark, docs_df)]
    raw, identified, deduplicated, masked, sampled, encoded = (
        {row.doc_id: row for row in df.collect()} for df in results
    )
    assert len(identified) >= 0.99 * len(raw) and identified.items() <= raw.items()
    assert (
        len({row.text for row in deduplicated.values()})
        == len(deduplicated)
        >= 0.85 * len(raw)
    )
    assert deduplicated.items() < identified.items()

    changed_ids = {
        doc_id for doc_id, row in deduplicated.items() if masked[doc_id] != row
    }
    assert changed_ids and changed_ids == {
        doc_id for doc_id, row in deduplicated.items() if find_spans(row.text)
    }
    assert all(
        len(row.text) == row.n_chars and not find_spans(row.text)
        for row in masked.values()
    )

    assert sampled.items() < masked.items() and encoded.keys() == sampled.keys()
    reference = SentencePieceProcessor(tables.tokenizer_path(tables.SENTENCEPIECE_FILE))
    assert all(
        row.ids == reference.encode(sampled[doc_id].text)
        for doc_id, row in encoded.items()
    )
    assert_rows(corpus_pipeline.run(spark, sample_dir), encoded.values())


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_case_rows(spark, stage):
    docs_df = make_edge_case_documents_df(spark)
    output_ids = {row.doc_id for row in stage(spark, docs_df, "unused").collect()}
    assert output_ids and output_ids <= {row.doc_id for row in docs_df.collect()}


def test_empty_input_produces_empty_output(spark):
    results = run_stages(spark, make_edge_case_documents_df(spark).limit(0))
    assert all(df.isEmpty() for df in results)
