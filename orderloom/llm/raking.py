"""Rake a table of cells to tempered shares, with a target for every value of every attribute.

A cell is a combination of attribute values, so the cell count depends on the corpus. A table small
enough to broadcast is raked in memory, which saves several Spark jobs per sweep; larger tables are
raked with joins. Both paths apply the same updates to all cells, so only the runtime differs.

A cell's weight is the product of its values' factors, and its sampling probability is that weight
capped at 1. A value above its target is scaled down. A value below its target can gain tokens only
in uncapped cells, so its correction is computed from those. Neither update overshoots.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, when, zeroifnull

from orderloom import settings
from orderloom.operators.skew import LookupTable
from orderloom.sources.scratch import (
    materialize,
    materialize_with_size,
    create_scratch_folder,
    scratch_scope,
)

# Clamp weights so that conflicting targets cannot drive them to 0 or infinity.
_MIN_WEIGHT, _MAX_WEIGHT = 1e-100, 1e100


def fit_tempered_probabilities(
    cells: DataFrame,
    budget_share: float,
    power: float = 0.5,
    tolerance: float = 1e-7,
    max_sweeps: int = 2000,
) -> tuple[DataFrame, float]:
    """Fit a probability (`chance`) for each distinct `cell`, an attribute struct with `size` tokens.

    Every value, including null, gets a target share of the budget proportional to its token count
    raised to `power`. A value with too few tokens is kept in full, and the shortfall goes to the
    others. Also returns the largest deviation from any target, as a fraction of the budget.
    """
    if not 0 < budget_share <= 1:
        raise ValueError("give a budget share above 0 and up to 1")
    cells, n_bytes = materialize_with_size(
        cells.select("cell", zeroifnull("size").alias("size"))
    )
    budget = budget_share * cells.agg(zeroifnull(F.sum("size"))).first()[0]
    if not budget or budget_share == 1:
        return cells.select("cell", lit(1.0).alias("chance")), 0.0

    is_broadcastable = n_bytes <= settings.get_broadcast_threshold(cells.sparkSession)
    fitter = (_InMemoryFitter if is_broadcastable else _DistributedFitter)(
        cells, budget, power
    )
    error = fitter.error()
    for _ in range(max_sweeps):
        if error <= tolerance * budget:
            break
        drift, error = fitter.sweep(), fitter.error()
        # Stop once corrections for conflicting targets cancel out; further sweeps change nothing.
        if drift <= tolerance * error:
            break
    return fitter.chances(), float(error / budget)


def allocate_capped_budget(
    shares: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget in proportion to `shares`, capping each value at its available tokens."""
    has_share = shares > 0
    scales = available[has_share] / shares[has_share]
    order = np.argsort(scales)
    scales = scales[order]
    sorted_shares = shares[has_share][order]
    tokens = available[has_share][order]
    allocated = tokens.cumsum() - tokens + scales * sorted_shares[::-1].cumsum()[::-1]
    scale = np.interp(budget, np.append(0, allocated), np.append(0, scales))
    return np.minimum(available, scale * shares)


def compute_tempered_targets(
    cells: DataFrame, key: str, budget: float, power: float = 0.5
) -> DataFrame:
    """Return the token target (`wanted`) per `key`: its tempered share, capped at its token count."""
    totals = materialize(cells.groupBy(key).agg(F.sum("size").alias("size")))
    size = col("size")
    share = col("size") ** power
    scale = 0.0
    # Every iteration except the last caps at least one more value.
    while True:
        is_capped = size <= scale * share
        aggs = F.sum(when(is_capped, size).otherwise(0)), F.sum(when(~is_capped, share))
        capped_tokens, uncapped_shares = totals.agg(*aggs).first()
        if not uncapped_shares or (budget - capped_tokens) / uncapped_shares <= scale:
            return totals.select(key, least(size, scale * share).alias("wanted"))
        scale = (budget - capped_tokens) / uncapped_shares


class _InMemoryFitter:
    """Fits cell weights in a NumPy array on the driver."""

    def __init__(self, cells: DataFrame, budget: float, power: float):
        self.spark = cells.sparkSession
        self.table = cells.coalesce(1).sortWithinPartitions("cell").toArrow()
        self.sizes = self.table["size"].to_numpy().astype(float)
        self.weights = np.ones(len(self.sizes))
        self.margins = []
        for values in self.table["cell"].combine_chunks().flatten():
            class_indices = values.dictionary_encode(
                null_encoding="encode"
            ).indices.to_numpy()
            available = np.bincount(class_indices, self.sizes)
            self.margins.append(
                (
                    class_indices,
                    allocate_capped_budget(available**power, available, budget),
                )
            )

    def _kept(self) -> np.ndarray:
        return self.sizes * np.minimum(1, self.weights)

    def error(self) -> float:
        expected = self._kept()
        return max(
            np.abs(np.bincount(indices, expected) - target).max()
            for indices, target in self.margins
        )

    def sweep(self) -> float:
        """Adjust the weights once per attribute and return the drift.

        Drift is the sum of each cell's relative weight change times the tokens it can gain or lose.
        """
        prev_weights = self.weights
        for indices, target in self.margins:
            expected = self._kept()
            current = np.bincount(indices, expected)
            uncapped = np.bincount(indices, expected * (self.weights < 1))
            factors = np.ones(len(target))
            np.divide(target, current, out=factors, where=current > target)
            np.divide(
                target - current + uncapped,
                uncapped,
                out=factors,
                where=(current < target) & (uncapped > 0),
            )
            self.weights = np.clip(
                self.weights * factors[indices], _MIN_WEIGHT, _MAX_WEIGHT
            )
        ratio = self.weights / prev_weights
        prob = np.minimum(1, prev_weights)
        change = np.maximum(prob * (1 - ratio), (1 - prob) * (1 - 1 / ratio))
        return (self.sizes * change).sum()

    def chances(self) -> DataFrame:
        columns = {"cell": self.table["cell"], "chance": np.minimum(1, self.weights)}
        return self.spark.createDataFrame(pa.table(columns))


class _DistributedFitter:
    """Fits cell weights in a materialized table, collecting only scalar aggregates to the driver."""

    def __init__(self, cells: DataFrame, budget: float, power: float):
        # Wrap each join key in a struct to make the join null-safe.
        keys = {
            f"value_{i}": struct(col("cell")[name].alias("value"))
            for i, name in enumerate(cells.schema["cell"].dataType.names)
        }
        self.keys, self.folder = list(keys), None
        self.cells = cells.withColumns(keys | {"weight": lit(1.0)})
        self.targets = {
            key: compute_tempered_targets(self.cells, key, budget, power)
            for key in keys
        }

    def _margin(self, cells: DataFrame, key: str) -> DataFrame:
        expected = col("size") * least("weight", lit(1.0))
        uncapped = F.sum(when(col("weight") < 1, expected)).alias("free")
        return (
            cells.groupBy(key)
            .agg(F.sum(expected).alias("now"), uncapped)
            .join(self.targets[key], key)
        )

    def error(self) -> float:
        abs_error = F.abs(col("now") - col("wanted")).alias("miss")
        margin_errors = (
            self._margin(self.cells, key).select(abs_error) for key in self.keys
        )
        return (
            reduce(DataFrame.unionByName, margin_errors).agg(F.max("miss")).first()[0]
        )

    def sweep(self) -> float:
        """Run a sweep as in `_InMemoryFitter.sweep`, keeping only the latest sweep's table on disk."""
        spark = self.cells.sparkSession
        target = col("wanted")
        current = col("now")
        uncapped = col("free")
        factor = (
            when(current > target, target / current)
            .when(
                (current < target) & (uncapped > 0),
                (target - current + uncapped) / uncapped,
            )
            .otherwise(1.0)
        )
        weight = greatest(col("weight") * col("factor"), lit(_MIN_WEIGHT))
        weight = least(weight, lit(_MAX_WEIGHT))

        prev_folder, self.folder = self.folder, create_scratch_folder(spark)
        cells = self.cells.withColumn("before", col("weight"))
        path = f"{self.folder.path}/cells"
        with scratch_scope():
            for i, key in enumerate(self.keys):
                cells = materialize(cells) if i else cells
                factors = LookupTable(
                    self._margin(cells, key).select(key, factor.alias("factor")), key
                )
                cells = (
                    factors.join_to(cells).withColumn("weight", weight).drop("factor")
                )
            cells.write.parquet(path)
        self.cells = spark.read.schema(cells.schema).parquet(path)
        if prev_folder:
            prev_folder.remove()

        ratio = col("weight") / col("before")
        prob = least("before", lit(1.0))
        change = greatest(prob * (1 - ratio), (1 - prob) * (1 - 1 / ratio))
        return self.cells.agg(F.sum(col("size") * change)).first()[0]

    def chances(self) -> DataFrame:
        return self.cells.select("cell", least("weight", lit(1.0)).alias("chance"))
