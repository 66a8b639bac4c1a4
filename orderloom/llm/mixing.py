"""Sample a corpus to target shares of several attributes using iterative proportional fitting.

Sources, languages and topics overlap, so weighting by one shifts the shares of the others. Raking
(Deming and Stephan, 1940) assigns each value a factor and adjusts the factors one attribute at a
time until all target token shares are met. A document's sampling probability is the product of its
factors.

Spark aggregates the corpus to token counts per combination of values, which is all the fit needs.
In `fit_mixture` the caller's targets bound the size of that table. In `rebalance_corpus` every value
has a target regardless of cardinality, so the probabilities are also a table, joined to the rows.
"""

import logging
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    least,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from orderloom.llm import raking, tables
from orderloom.llm.tasks import unique_column_name, make_text_udf
from orderloom.operators.skew import LookupTable
from orderloom.sources.scratch import materialize

# Target token share for each value, by column. If the shares sum to less than 1, the remainder goes
# to all other values combined, including null.
Targets = Mapping[str, Mapping[object, float]]

_KEYWORD_LENGTH = 6
_MAX_FACTOR = 1e12
_ERROR_WARNING_THRESHOLD = 0.001

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Fitted factors per column: one for all unlisted values, then one for each entry in `values`.

    `error` is the largest deviation from any target, as a fraction of the budget. It exceeds the
    tolerance only if the targets conflict.
    """

    values: dict[str, list]
    factors: dict[str, list[float]]
    error: float

    def probability(self) -> Column:
        """Return each row's calibrated sampling probability."""
        class_indices = {
            name: _class_index(name, values) for name, values in self.values.items()
        }
        row_factors = (
            lit(factors)[class_indices[name]] for name, factors in self.factors.items()
        )
        return least(prod(row_factors, start=lit(1.0)), lit(1.0))


def _class_index(column: str, values: list) -> Column:
    """Return the 1-based index of a row's value in `values`, or 0 if it is not listed."""
    if not values:
        return lit(0)
    return zeroifnull(array_position(lit(values), col(column))).cast("int")


def fit_mixture(
    docs: DataFrame,
    targets: Targets,
    budget_share: float = 0.5,
    token_count_col: str = "n_tokens",
    tolerance: float = 1e-7,
    max_sweeps: int = 2000,
) -> Mixture:
    """Fit probabilities that sample an expected `budget_share` of all tokens in the target shares.

    Documents are never oversampled. A value with too few tokens for its share is kept in full, and
    the shortfall is redistributed proportionally across the column's other values. Null token counts
    are treated as 0. If the targets conflict, a warning is logged and the last column takes priority.
    """
    if not targets or not 0 < budget_share <= 1:
        raise ValueError(
            "give at least one target, and a budget share above 0 and up to 1"
        )
    for name, shares in targets.items():
        if min(shares.values(), default=0) < 0 or sum(shares.values()) > 1 + 1e-9:
            raise ValueError(
                f"the shares of {name} must not be negative or add up to more than 1"
            )
    values = {name: list(shares) for name, shares in targets.items()}
    cell = array(*(_class_index(name, values[name]) for name in targets)).alias("cell")
    cell_rows = sorted(
        docs.groupBy(cell).agg(zeroifnull(F.sum(token_count_col))).collect()
    )
    class_indices = (
        np.array([row[0] for row in cell_rows], np.intp).reshape(-1, len(targets)).T
    )
    sizes = np.array([row[1] for row in cell_rows], float)

    budget = budget_share * sizes.sum()
    target_margins = []
    for indices, shares in zip(class_indices, targets.values()):
        all_shares = np.array(
            [round(max(0, 1 - sum(shares.values())), 9), *shares.values()]
        )
        available = np.bincount(indices, sizes, len(all_shares))
        target_margins.append(
            raking.allocate_capped_budget(all_shares, available, budget)
        )
    factors, error = _rake(
        class_indices, sizes, target_margins, tolerance * budget, max_sweeps
    )
    fitted_factors = {
        name: col_factors.tolist() for name, col_factors in zip(targets, factors)
    }
    mixture = Mixture(values, fitted_factors, float(error / budget) if budget else 0.0)
    if mixture.error > tolerance:
        _warn_if_target_missed(mixture.error)
    return mixture


def _warn_if_target_missed(error: float) -> None:
    if error > _ERROR_WARNING_THRESHOLD:
        log.warning("a target is missed by %.1f%% of the budget", 100 * error)


def _rake(
    class_indices: np.ndarray,
    sizes: np.ndarray,
    targets: list[np.ndarray],
    abs_tol: float,
    max_sweeps: int,
) -> tuple[list[np.ndarray], float]:
    factors = [np.ones(len(target)) for target in targets]

    def expected_tokens(col_idx: int) -> np.ndarray:
        probs = np.minimum(
            1,
            prod(col_factors[idx] for col_factors, idx in zip(factors, class_indices)),
        )
        return np.bincount(class_indices[col_idx], sizes * probs, len(targets[col_idx]))

    def max_error() -> float:
        return max(
            np.abs(expected_tokens(col_idx) - target).max()
            for col_idx, target in enumerate(targets)
        )

    for _ in range(max_sweeps):
        if max_error() <= abs_tol:
            break
        for col_idx, target in enumerate(targets):
            current = expected_tokens(col_idx)
            correction = np.divide(
                target, current, out=np.ones(len(target)), where=current > 0
            )
            factors[col_idx] = np.minimum(factors[col_idx] * correction, _MAX_FACTOR)
    return factors, max_error()


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    sampling_key: Column | str = "doc_id",
) -> DataFrame:
    """Sample rows at their calibrated probabilities, without modifying or shuffling them.

    Sampling hashes `sampling_key`, so task retries and reruns select the same rows. Rows with the
    same key are kept or dropped together; if ids may be null or duplicated, pass `id_and_text()`.
    """
    return docs.filter(_uniform_hash(seed, sampling_key) < mixture.probability())


def _uniform_hash(seed: int, sampling_key: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), sampling_key), 11) / 2.0**53


def id_and_text() -> Column:
    """Return a sampling key that distinguishes documents even with a null or placeholder `doc_id`."""
    return xxhash64("doc_id", "text")


def text_profile(spark: SparkSession, n_topics: int = 8) -> Column:
    """Derive a struct of `n_tokens` and `topic` from `text`, for corpora that lack these columns.

    Tokens are whitespace-separated words. The topic is the document's most frequent long word,
    hashed into one of `n_topics` buckets. A text with no long words has a null topic.
    """

    def profile_text(text: str) -> tuple[int, int | None]:
        words = text.lower().split()
        long_word_counts = Counter(
            [word for word in words if len(word) >= _KEYWORD_LENGTH]
        )
        keyword = max(long_word_counts, key=long_word_counts.get, default=None)
        return len(words), keyword and zlib.crc32(keyword.encode()) % n_topics

    def profile_batch(texts: pa.StringArray) -> pa.Array:
        profile_type = pa.struct({"n_tokens": pa.int64(), "topic": pa.int32()})
        return pa.array(map(profile_text, texts.to_pylist()), profile_type)

    return make_text_udf(spark, profile_batch, "struct<n_tokens: long, topic: int>")(
        "text"
    )


def _with_sampling_probabilities(
    docs: DataFrame, profile_col: str, prob_col: str, budget_share: float
) -> DataFrame:
    """Add `prob_col`, fitted to tempered shares of every source, language and topic."""
    cell = struct("source", "lang", f"{profile_col}.topic")
    key = unique_column_name(docs, "cell")
    cells = docs.groupBy(cell.alias("cell")).agg(
        F.sum(f"{profile_col}.n_tokens").alias("size")
    )
    probs, error = raking.fit_tempered_probabilities(cells, budget_share)
    _warn_if_target_missed(error)
    return (
        LookupTable(probs.toDF(key, prob_col), key)
        .join_to(docs.withColumn(key, cell))
        .drop(key)
    )


def rebalance_corpus(
    docs: DataFrame, budget_share: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample `budget_share` of the tokens so that no `source`, `lang` or topic dominates.

    Every value, including rare values and null, gets a target share proportional to the square root
    of its token count. A warning is logged if the targets cannot all be met.

    The schema is unchanged, and the sampling key covers both `doc_id` and `text`. Sampling scans the
    texts a second time, and shuffles them only if the probability table is too large to broadcast.
    """
    profile_col = unique_column_name(docs, "profile")
    prob_col = unique_column_name(docs, "chance")
    profiled = docs.withColumn(profile_col, text_profile(docs.sparkSession))
    weighted = _with_sampling_probabilities(
        profiled, profile_col, prob_col, budget_share
    )
    return weighted.filter(_uniform_hash(seed, id_and_text()) < col(prob_col)).drop(
        profile_col, prob_col
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `rebalance_corpus` sample with its attributes, token counts and probabilities."""
    docs = tables.read_documents(spark, data_dir)
    derived_cols = text_profile(spark).alias("of"), id_and_text().alias("identity")
    profiled = materialize(docs.select("doc_id", "source", "lang", *derived_cols))
    weighted = _with_sampling_probabilities(
        profiled, "of", "probability", budget_share=0.5
    )
    sample = weighted.filter(_uniform_hash(0, "identity") < col("probability"))
    return sample.select(
        "doc_id", "source", "lang", "of.topic", "of.n_tokens", "probability"
    )
