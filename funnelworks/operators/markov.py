"""Absorption probabilities for a target state, computed for many Markov chains at once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from funnelworks.operators.frames import union_all
from funnelworks.operators.joins import salted_join
from funnelworks.runtime import materialize

# Each chain is reduced to this many states, then solved in one task as a 32 MB dense matrix.
MAX_DENSE_STATES = 2000


def compute_absorption_probabilities(
    transitions: DataFrame,
    chain: str,
    target: str,
    max_dense_states: int = MAX_DENSE_STATES,
) -> DataFrame:
    """Compute ``visits`` and the probability (``chance``) of reaching ``target`` per chain state.

    ``transitions`` holds the count ``n`` for each ``chain``, ``state`` and ``next_state``. A null
    ``next_state`` means exiting the chain, and is the target's only transition. Every state must
    have a path to an exit, which holds for counts derived from finite journeys.

    States are eliminated in distributed passes until each chain fits in one task, and their
    probabilities are then recovered by back-substitution. The result is exact at any size, and the
    number of passes depends only on which transitions occur, not on their counts.
    """
    transitions = materialize(transitions)
    keys = [chain, "state"]
    steps = transitions.where("NOT (state <=> next_state)").withColumn(
        "n", col("n").cast("double")
    )
    eliminated = []
    while not (
        large_chains := _find_large_chains(max_dense_states, steps, chain)
    ).isEmpty():
        independent = _select_independent_states(
            salted_join(steps, large_chains, [chain]), chain, target
        )
        marked = materialize(salted_join(steps, independent, keys, "left"))
        exits = marked.where("total IS NOT NULL").selectExpr(
            *keys, "next_state", "n / total AS p"
        )
        eliminated.append(exits)
        steps = materialize(
            _bypass(marked.where("total IS NULL").drop("total"), exits, chain)
        )

    solved = [_solve_dense(steps, chain, target)]
    for exits in reversed(eliminated):
        solved[-1] = materialize(solved[-1])
        next_probs = union_all(solved).withColumnRenamed("state", "next_state")
        by_state = salted_join(
            exits, next_probs, [chain, "next_state"], "left"
        ).groupBy(*keys)
        solved.append(
            by_state.agg(expr("least(sum(p * coalesce(chance, 0)), 1) AS chance"))
        )
    return (
        transitions.groupBy(*keys)
        .agg(F.sum("n").alias("visits"))
        .join(union_all(solved), keys)
    )


def _find_large_chains(max_states: int, steps: DataFrame, chain: str) -> DataFrame:
    state_counts = steps.groupBy(chain).agg(count_distinct("state").alias("states"))
    return state_counts.where(col("states") > max_states).select(chain)


def _select_independent_states(steps: DataFrame, chain: str, target: str) -> DataFrame:
    """Select non-adjacent states to eliminate in one pass, with their ``total`` outgoing weight.

    Of two adjacent states, the one whose elimination adds fewer transitions (less fill-in) is
    chosen first, so high-degree states are retained.
    """
    endpoints = steps.selectExpr(
        chain, "stack(2, state, n, next_state, NULL) AS (state, leaving)"
    )
    cost = "count(leaving) * (count(*) - count(leaving)) AS added, xxhash64(state) AS luck, state"
    states = materialize(
        endpoints.where(col("state") != target)
        .groupBy(chain, "state")
        .agg(F.sum("leaving").alias("total"), expr(f"struct({cost}) AS cost"))
    )
    costs = states.drop("total")
    next_costs = costs.toDF(chain, "next_state", "next_cost")
    edges = materialize(salted_join(steps, costs, [chain, "state"]))
    deferred = salted_join(edges, next_costs, [chain, "next_state"]).selectExpr(
        chain, "greatest(cost, next_cost).state AS state"
    )
    return states.join(deferred.distinct(), [chain, "state"], "left_anti").drop("cost")


def _bypass(steps: DataFrame, exits: DataFrame, chain: str) -> DataFrame:
    """Redirect transitions into eliminated states to those states' successors.

    Self-loops are dropped because they do not affect absorption probabilities.
    """
    successors = exits.toDF(chain, "next_state", "beyond", "p")
    return (
        salted_join(steps, successors, [chain, "next_state"], "left")
        .withColumn("next_state", expr("IF(p IS NULL, next_state, beyond)"))
        .where("NOT (state <=> next_state)")
        .groupBy(chain, "state", "next_state")
        .agg(expr("sum(n * coalesce(p, 1)) AS n"))
    )


def _solve_dense(steps: DataFrame, chain: str, target: str) -> DataFrame:
    # Closures are serialized by value, so the executors do not need this package installed.
    def solve_chain(table: pa.Table) -> pa.Table:
        sources, dests, counts = (
            table[c].to_pylist() for c in ("state", "next_state", "n")
        )
        index = {state: i for i, state in enumerate(sorted(set(sources)))}
        num_states = len(index)
        weights = np.zeros((num_states, num_states + 1))
        weights[
            [index[s] for s in sources], [index.get(d, num_states) for d in dests]
        ] = counts
        transition_matrix = weights[:, :num_states] / weights.sum(axis=1)[:, None]

        # Exclude states that cannot reach the target, so their probability stays exactly 0.
        is_target = np.array([state == target for state in index])
        reaches_target = is_target.copy()
        frontier = is_target
        while frontier.any():
            frontier = transition_matrix[:, frontier].any(axis=1) & ~reaches_target
            reaches_target |= frontier
        unknown = reaches_target & ~is_target

        probs = is_target.astype(float)
        system = np.eye(unknown.sum()) - transition_matrix[np.ix_(unknown, unknown)]
        probs[unknown] = np.linalg.solve(
            system, transition_matrix[unknown] @ probs
        ).clip(0, 1)
        chain_ids = pa.repeat(table[chain][0], num_states)
        return pa.table({chain: chain_ids, "state": list(index), "chance": probs})

    output_template = steps.selectExpr(chain, "state", "n AS chance")
    return steps.groupBy(chain).applyInArrow(solve_chain, output_template.schema)
