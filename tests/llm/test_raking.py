"""In-memory and join-based raking both meet the tempered marginal target of every value."""

from collections import Counter
from itertools import product

import pytest

from orderloom import settings
from orderloom.llm import raking
from tests.support import make_df

IN_MEMORY = {}
BY_JOINS = {settings.BROADCAST_BYTES_SETTING: 0}


def fit_sampling_probabilities(spark, sizes: dict, conf: dict) -> tuple[dict, float]:
    cells_df = spark.createDataFrame(
        sizes.items(), "cell struct<a: string, b: string>, size long"
    )
    with settings.session_defaults(spark, conf):
        probabilities_df, error = raking.fit_tempered_probabilities(
            cells_df.coalesce(2), 0.5
        )
    return {
        tuple(cell): probability for cell, probability in probabilities_df.collect()
    }, error


def test_rare_values_and_null_get_separate_targets(spark):
    rare_sizes = {str(i): 1 for i in range(30)}
    cells_df = make_df(
        spark,
        ({"big": 64, "small": 36, None: 9} | rare_sizes).items(),
        "a string, size long",
    )
    targets = dict(raking.compute_tempered_targets(cells_df, "a", budget=64).collect())
    assert targets == pytest.approx({"big": 16, "small": 12, None: 6} | rare_sizes)


def test_both_strategies_meet_targets_with_same_probabilities(spark):
    source_sizes = {"hot": 40_000, None: 900, **{str(i): 100 for i in range(20)}}
    sizes = {
        (source, lang): size * (3 if (lang == "en") == (source == "hot") else 2) // 5
        for (source, size), lang in product(source_sizes.items(), ["en", None])
    } | {("empty", "en"): 0}
    probabilities, error = fit_sampling_probabilities(spark, sizes, IN_MEMORY)
    source_marginals = Counter()
    lang_marginals = Counter()
    lang_sizes = Counter()
    for (source, lang), size in sizes.items():
        source_marginals[source] += size * probabilities[source, lang]
        lang_marginals[lang] += size * probabilities[source, lang]
        lang_sizes[lang] += size
    scale = 21_450 / sum(size**0.5 for size in lang_sizes.values())
    assert source_marginals == pytest.approx(
        source_sizes | {"hot": 18_550, "empty": 0}, abs=0.01
    )
    assert lang_marginals == pytest.approx(
        {lang: scale * size**0.5 for lang, size in lang_sizes.items()}
    )

    join_probabilities, join_error = fit_sampling_probabilities(spark, sizes, BY_JOINS)
    assert join_probabilities == pytest.approx(probabilities, rel=1e-9)
    assert max(error, join_error) <= 1e-7


@pytest.mark.parametrize("route", [IN_MEMORY, BY_JOINS])
def test_conflicting_targets_report_residual_error_and_still_meet_budget(spark, route):
    sizes = {("hot", "en"): 400} | {(str(i), "de"): 100 for i in range(4)}
    probabilities, error = fit_sampling_probabilities(spark, sizes, route)
    assert probabilities == pytest.approx(dict.fromkeys(sizes, 0.5))
    assert error == pytest.approx(1 / 2 - 1 / 3)
