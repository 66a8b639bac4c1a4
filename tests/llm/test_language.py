"""Test the GRU's gradients and its language identification on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import aggregate, col, left, lit, min_by, transform, when

from orderloom.llm import gru, language, tables
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents_df,
    get_executed_plan,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return tables.read_documents(spark, sample_dir)


@pytest.fixture(scope="module")
def model(docs):
    return language.fit_language_model(docs.where(~language.is_held_out()))


@pytest.fixture(scope="module")
def examples(docs) -> dict[str, str]:
    """Return one held-out text per language."""
    long_docs = docs.where(
        language.is_held_out() & col("text").rlike(r"^[\pL .,\n]{2000}")
    )
    return dict(
        long_docs.groupBy("lang")
        .agg(min_by(left("text", lit(2000)), "doc_id"))
        .collect()
    )


def test_backpropagation_equals_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(5 * param.astype(float) for param in gru.initialise_network(3, 4, rng))
    )
    windows = rng.integers(4, size=(7, 5))
    weights = rng.random((7, 5))
    labels = np.arange(5) % 3

    def compute_loss(perturbed_network):
        probabilities = gru.predict_label_probabilities(perturbed_network, windows)[
            :, labels, np.arange(5)
        ]
        return -(weights * np.log(probabilities)).sum()

    for name, gradient in (
        gru.compute_gradient(network, windows, labels, weights)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + delta})
            for delta in (step, -step)
        )
        assert compute_loss(network_plus) - compute_loss(
            network_minus
        ) == pytest.approx(2 * (gradient * step).sum(), rel=1e-5)


def test_identifies_languages_of_held_out_documents(spark, sample_dir, docs):
    predictions = (
        language.document_languages(spark, sample_dir).join(docs, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == docs.count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.99
    assert predictions.score.between(0, 1).all()


def test_model_is_independent_of_held_out_labels_and_partitioning(docs, model):
    label = when(language.is_held_out(), "xx").otherwise(col("lang"))
    relabelled_df = docs.withColumn("lang", label).repartition(3)
    retrained_model = language.fit_language_model(
        relabelled_df.where(~language.is_held_out())
    )
    assert retrained_model.languages == model.languages
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_predicts_a_label_per_byte_position(model, examples):
    text_bytes = (examples["de"][:500] + " " + examples["fr"][:500]).encode()
    probabilities = gru.predict_label_probabilities(
        model.network, np.frombuffer(text_bytes, np.uint8)[:, None]
    )
    labels = np.array(model.languages)[probabilities[:, :, 0].argmax(axis=1)]
    assert (labels[:400] == "de").mean() > 0.9 and (labels[-400:] == "fr").mean() > 0.9


def test_splits_passages_at_language_boundaries(spark, model, examples):
    multilingual_text = (
        examples["de"][:700] + examples["fr"][:500] + examples["de"][700:1300]
    )
    docs = make_documents_df(
        spark,
        enumerate([multilingual_text, examples["es"], examples["en"][:90], "1 + 2"]),
    )
    passages_by_id = dict(
        language.label_passages(docs, model).select("doc_id", "passages").collect()
    )
    languages, starts, ends = zip(*passages_by_id[0])
    assert languages == ("de", "fr", "de") and (*starts, 1800) == (0, *ends)
    assert starts == pytest.approx((0, 700, 1200), abs=100)
    assert [passages_by_id[doc_id] for doc_id in (1, 2, 3)] == [
        [("es", 0, 2000)],
        [("en", 0, 90)],
        [],
    ]


def test_label_passages_handles_edge_cases_and_empty_input(spark, model):
    docs = make_edge_case_documents_df(spark)
    lengths = transform("passages", lambda passage: passage.end - passage.start)
    total_length = aggregate(
        lengths, lit(0).cast("long"), lambda total, length: total + length
    )
    expected = [(doc.doc_id, len((doc.text or "").strip())) for doc in docs.collect()]
    assert_rows(
        language.label_passages(docs, model).select("doc_id", total_length), expected
    )
    assert_rows(language.label_passages(docs.limit(0), model), [])


def test_filter_scores_full_text_and_drops_evenly_mixed_languages(
    spark, model, examples
):
    mostly_spanish = examples["en"] * 20 + examples["es"].upper() * 60
    texts = [mostly_spanish, " ".join(examples.values()), "12 + 3"]
    mixed_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "lang", lit(None).cast("string")
    )
    filtered_df = language.filter_by_language_score(mixed_df, model)
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_rows(filtered_df.select("doc_id", "lang"), [(0, "es")])


def test_language_identification_handles_edge_cases(spark):
    docs = make_edge_case_documents_df(spark)
    model = language.fit_language_model(docs, steps=2)
    predictions_df = language.identify_languages(docs, model)
    assert (
        model.languages == ["de", "en", "fr"] and predictions_df.count() == docs.count()
    )
    undetermined_df = predictions_df.where("lang_pred = 'und'").select(
        "doc_id", "score"
    )
    assert_rows(undetermined_df, [(1, 0.0), (2, 0.0), (3, 0.0)])
    assert language.filter_by_language_score(docs, model).columns == docs.columns


def test_filter_keeps_readable_texts_in_unlabelled_corpus(spark):
    docs = make_edge_case_documents_df(spark).withColumn(
        "lang", lit(None).cast("string")
    )
    filtered_df = language.filter_by_language_score(
        docs, language.fit_language_model(docs)
    )
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id"), zip([4, 4, 4, None, -7, 8]))


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0.0)), ([(1, "a")], ("en", 1.0))]
)
def test_handles_zero_or_one_training_language(spark, examples, expected):
    model = language.fit_language_model(make_documents_df(spark, examples))
    docs = make_documents_df(spark, [(2, "b")])
    assert_rows(
        language.identify_languages(docs, model).select("lang_pred", "score"),
        [expected],
    )
    assert_rows(language.identify_languages(docs.limit(0), model), [])
