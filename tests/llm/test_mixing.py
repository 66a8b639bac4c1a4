"""Test that raked sampling probabilities and the resulting sample meet all target proportions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from orderloom.llm import mixing, tables
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

TARGET_PROPORTIONS = {
    "source": {"web": 0.4, "books": 0.35, "code": 0.25},
    "lang": {"en": 0.5, "de": 0.3},
    "topic": {0: 0.25, 1: 0.25, 2: 0.5},
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with skewed sources, source-dependent languages and some nulls."""

    def choose_by_hash(seed: int, values: list):
        return lit(values)[pmod(xxhash64(lit(seed), "id"), len(values)).cast("int")]

    source = choose_by_hash(1, ["web"] * 4 + ["books", "code"])
    web_lang = choose_by_hash(2, ["en"] * 3 + ["de"])
    non_web_lang = choose_by_hash(2, ["en", "de", None])
    lang = when(source == "web", web_lang).otherwise(non_web_lang)
    columns = [
        "id",
        source,
        lang,
        choose_by_hash(3, [0, 1, 2]),
        choose_by_hash(4, [None, 0, 10, 100, 200]),
    ]
    df = (
        spark.range(200_000)
        .select(*columns)
        .toDF("doc_id", *TARGET_PROPORTIONS, "n_tokens")
    )
    return with_conflicting_columns(df)


def sum_tokens_by(df, column: str, weight=1) -> dict:
    return dict(df.groupBy(column).agg(F.sum(col("n_tokens") * weight)).collect())


def test_expected_and_sampled_tokens_meet_every_target(corpus):
    mixture = mixing.fit_mixture(corpus, TARGET_PROPORTIONS, budget_share=0.4)
    budget = 0.4 * corpus.agg(F.sum("n_tokens")).first()[0]
    sample_df = mixing.sample_mixture(corpus, mixture)
    assert mixture.error <= 1e-7
    assert "Exchange" not in get_executed_plan(sample_df)
    for column, shares in (
        TARGET_PROPORTIONS | {"lang": TARGET_PROPORTIONS["lang"] | {None: 0.2}}
    ).items():
        expected = {value: share * budget for value, share in shares.items()}
        assert sum_tokens_by(corpus, column, mixture.probability()) == pytest.approx(
            expected, rel=1e-5
        )
        assert sum_tokens_by(sample_df, column) == pytest.approx(expected, rel=0.03)


def test_sample_depends_on_seed_but_not_partitioning(corpus):
    def sample_doc_ids(df, seed):
        sample_df = mixing.sample_mixture(
            df, mixing.fit_mixture(df, TARGET_PROPORTIONS), seed
        )
        return set(sample_df.select("doc_id").collect())

    subset_df = corpus.filter("doc_id < 2000")
    assert (
        sample_doc_ids(subset_df, 0)
        == sample_doc_ids(subset_df.repartition(3), 0)
        != sample_doc_ids(subset_df, 1)
    )


def test_fully_retains_rare_source_and_drops_untargeted_source(spark):
    token_counts = {"rare": 10, "a": 500, "b": 400, "spam": 90}
    df = make_df(spark, token_counts.items(), "source string, n_tokens long")
    mixture = mixing.fit_mixture(
        df, {"source": {"rare": 0.4, "a": 0.3, "b": 0.1, "absent": 0.2}}
    )
    expected = {"rare": 10, "a": 367.5, "b": 122.5, "spam": 0}
    assert sum_tokens_by(df, "source", mixture.probability()) == pytest.approx(expected)


def test_reports_conflicting_targets_and_rejects_invalid_targets(spark, caplog):
    rows = [("a", "en", 9), ("b", "de", 9)]
    df = make_df(spark, rows, "source string, lang string, n_tokens long")
    assert (
        mixing.fit_mixture(df, {"source": {"a": 0.9}, "lang": {"en": 0.1}}).error > 0.5
    )
    assert "a target is missed" in caplog.text
    with pytest.raises(ValueError, match="source"):
        mixing.fit_mixture(df, {"source": {"a": 0.9, "b": 0.2}})


def test_downsamples_dominant_source_relative_to_many_small_sources(spark, tmp_path):
    sources = ["hot"] * 2000 + [f"small {number}" for number in range(1000)] * 4
    rows = [(doc_id, "a b c", "en", source, 5) for doc_id, source in enumerate(sources)]
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sampled_rows = mixing.mixed_documents(spark, str(tmp_path)).collect()
    scale = 3000 / (2000**0.5 + 1000 * 4**0.5)
    expected = [
        scale / (2000 if row.source == "hot" else 4) ** 0.5 for row in sampled_rows
    ]
    assert [row.probability for row in sampled_rows] == pytest.approx(expected)
    assert len(sampled_rows) == pytest.approx(3000, rel=0.05)
    assert sum(row.source == "hot" for row in sampled_rows) / len(
        sampled_rows
    ) == pytest.approx(0.022, abs=0.01)
    assert_rows(
        mixing.rebalance_corpus(docs), [rows[row.doc_id] for row in sampled_rows]
    )


def test_texts_with_same_keyword_share_a_topic(spark):
    texts = ["Tigers eat, tigers wander", "of tigers", "too few", None]
    profiles = (
        make_documents_df(spark, enumerate(texts))
        .select(mixing.text_profile(spark))
        .collect()
    )
    token_counts, topics = zip(*(profile for (profile,) in profiles))
    assert token_counts == (4, 2, 2, 0)
    assert topics == (topics[0], topics[0], None, None)


def test_rebalance_preserves_edge_case_rows_and_handles_empty_input(spark):
    docs = make_edge_case_documents_df(spark)
    assert_rows(mixing.rebalance_corpus(docs, budget_share=1), docs.collect())
    assert_rows(mixing.rebalance_corpus(docs.limit(0)), [])


@pytest.mark.parametrize("shared_id", [None, 0])
def test_distinct_texts_with_same_id_are_sampled_independently(spark, shared_id):
    docs = make_documents_df(
        spark, ((shared_id, f"note {number}") for number in range(2000))
    )
    assert mixing.rebalance_corpus(docs).count() == pytest.approx(1000, rel=0.1)


def test_halves_token_count_and_rebalances_languages_on_sample_data(spark, sample_dir):
    docs = tables.read_documents(spark, sample_dir)
    tokens_before = sum_tokens_by(
        docs.withColumn("n_tokens", mixing.text_profile(spark).n_tokens), "lang"
    )
    mixed_df = mixing.mixed_documents(spark, sample_dir)
    tokens_after = sum_tokens_by(mixed_df, "lang")
    assert sum(tokens_after.values()) == pytest.approx(
        sum(tokens_before.values()) / 2, rel=0.1
    )
    assert (
        tokens_after["en"] / tokens_before["en"]
        < 0.45
        < tokens_after["es"] / tokens_before["es"]
    )
    assert_rows(
        mixed_df.select("doc_id"),
        mixing.rebalance_corpus(docs).select("doc_id").collect(),
    )
