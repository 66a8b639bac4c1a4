"""Final-status probabilities for orders, from a Markov chain of status transitions.

The chain is solved exactly by state elimination: a transition into an eliminated status is replaced
by that status's outgoing transitions, until only terminal transitions remain. No convergence
threshold or iteration limit is needed, regardless of path length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.operators.skew import LookupTable, salted_join
from orderloom.plans.records import read_order_events
from orderloom.reports.lifecycle import get_status_transitions
from orderloom.sources.scratch import materialize

# A transition goes from `status` to `target`; `stops` marks it as terminal.
_TRANSITION_KEY = ("status", "target", "stops")


def compute_outcome_probabilities(
    events: DataFrame, block_size: int = 512
) -> DataFrame:
    """Compute the absorption `probability` from each `status` to each reachable `final_status`.

    Transition and termination probabilities are the frequencies observed in the event log. Each
    pass eliminates a block of up to `block_size` statuses, which bounds the matrix held by one task.
    It also eliminates every status with a lower in-degree than its neighbours, which removes rare
    statuses in bulk.
    """
    target = coalesce("to_status", "from_status")
    is_terminal = isnull("to_status")
    observed = (
        get_status_transitions(events)
        .select("from_status", target, is_terminal)
        .toDF(*_TRANSITION_KEY)
    )
    counts = materialize(
        observed.groupBy(*_TRANSITION_KEY).agg(
            count("*").cast("double").alias("weight")
        )
    )
    transitions = materialize(_normalise_weights(counts))
    while not transitions.filter(~col("stops")).isEmpty():
        transitions = materialize(
            _eliminate_statuses(
                transitions, *_select_statuses_to_eliminate(transitions, block_size)
            )
        )
    probability = least("weight", lit(1.0)).alias("probability")
    return transitions.select(
        "status", col("target").alias("final_status"), probability
    )


def _normalise_weights(transitions: DataFrame) -> DataFrame:
    totals = LookupTable(
        transitions.groupBy("status").agg(F.sum("weight").alias("total")), "status"
    )
    probability = zeroifnull(try_divide("weight", "total")).alias("weight")
    return totals.join_to(transitions).select(*_TRANSITION_KEY, probability)


def _select_statuses_to_eliminate(
    transitions: DataFrame, block_size: int
) -> tuple[list[str], DataFrame]:
    """Return the block and the full set of statuses to eliminate.

    Two selected statuses can be adjacent only if both are in the block.
    """
    non_terminal = transitions.filter(~col("stops"))
    rank = struct(count("*"), xxhash64("target"), "target").alias("rank")
    ranks = materialize(non_terminal.groupBy("target").agg(rank))
    block = [row.target for row in ranks.orderBy("rank").take(block_size)]
    ranked = LookupTable(ranks, "target").join_to(
        non_terminal.filter(col("status") != col("target"))
    )
    ranked = LookupTable(ranks.toDF("status", "own_rank"), "status").join_to(ranked)
    higher_ranked = ranked.select(
        greatest("rank", "own_rank").target.alias("target")
    ).distinct()
    retained = higher_ranked.filter(~col("target").isin(block))
    return block, ranks.select("target").join(retained, "target", "anti")


def _eliminate_statuses(
    transitions: DataFrame, block: list[str], selected: DataFrame
) -> DataFrame:
    status, target, is_terminal = map(col, _TRANSITION_KEY)
    source_lookup = LookupTable(selected.toDF("status"), "status")
    target_lookup = LookupTable(selected, "target")
    outgoing = source_lookup.join_to(transitions, "semi")
    remaining = source_lookup.join_to(transitions, "anti")

    # Remove self-loops and transitions within the block, so selected statuses keep only their exits.
    in_block = status.isin(block)
    is_internal = ~is_terminal & ((status == target) | in_block & target.isin(block))
    exits = _normalise_weights(outgoing.filter(~is_internal))
    block_groups = transitions.filter(in_block).groupBy(
        status, when(is_internal, target).alias("target")
    )
    exit_probs = _compute_exit_probabilities(
        block_groups.agg(F.sum("weight").alias("weight")), block
    )
    resolved_exits = materialize(
        _sum_transition_weights(
            _extend_walks(exit_probs, exits).union(exits.filter(~in_block))
        )
    )

    redirected = _extend_walks(remaining.filter(~is_terminal), resolved_exits)
    unchanged = target_lookup.join_to(
        remaining.filter(~is_terminal), "anti"
    ).unionByName(remaining.filter(is_terminal))
    return _sum_transition_weights(redirected.unionByName(unchanged)).union(
        resolved_exits
    )


def _extend_walks(walks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Extend each walk by every transition from its target, salting the join to handle skew."""
    joined = salted_join(
        walks, transitions.toDF("target", "next", "ends", "share"), "target", "status"
    )
    weight = col("weight") * col("share")
    return joined.select("status", "next", "ends", weight).toDF(
        *_TRANSITION_KEY, "weight"
    )


def _sum_transition_weights(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy(*_TRANSITION_KEY).agg(F.sum("weight").alias("weight"))


def _compute_exit_probabilities(
    block_transitions: DataFrame, block: list[str]
) -> DataFrame:
    """Compute the probability that a walk from each `status` in the block exits it from `target`.

    In `block_transitions`, a null target represents all exits. The elimination is subtraction-free,
    so it is numerically stable on long walks (Grassmann, Taksar and Heyman, 1985).
    """

    def solve(table):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        statuses, size = pa.array(block), len(block)
        rows = pc.index_in(table["status"], statuses).to_numpy()
        columns = pc.index_in(table["target"], statuses).fill_null(-1).to_numpy()
        indices = rows, np.where(columns < 0, size + rows, columns)
        probs = np.zeros((size, 2 * size))
        reachable = np.zeros((size, 2 * size), bool)
        probs[indices], reachable[indices] = table["weight"].to_numpy(), True
        for pivot in range(size):
            probs[pivot, pivot] = 0
            probs[pivot] /= probs[pivot].sum()
            for matrix in (probs, reachable):
                matrix += np.outer(matrix[:, pivot], matrix[pivot])
                matrix[:, pivot] = 0
        start_idx, exit_idx = np.nonzero(reachable[:, size:])
        columns = [
            statuses.take(start_idx),
            statuses.take(exit_idx),
            probs[start_idx, size + exit_idx],
        ]
        return pa.table(columns, ["status", "target", "weight"])

    return block_transitions.groupBy().applyInArrow(
        solve, "status string, target string, weight double"
    )


def status_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of each final status (delivered, cancelled, etc.) from each status."""
    return compute_outcome_probabilities(read_order_events(spark, data_dir))
