"""Solve ``x = b + A x`` on a weighted graph, with a guaranteed relative error bound at every node.

With non-negative ``A`` and ``b`` the solution is the Neumann series ``b + A b + A A b + ...``, which costs one
join and one aggregation per term. Its tail decays slowly but regularly, so it is extrapolated from the latest
terms, weighted to minimize the residual (reduced rank extrapolation).

The residual also bounds the error. Let ``s`` be the sum of the first ``n`` terms. Solving for ``s``
in place of ``b`` gives at most ``n x``, so a residual within ``e s`` at every node means an error
within ``e n x``.

Extrapolation is ineffective on long chains and cycles. When convergence stalls, low-degree nodes are eliminated
exactly and the reduced system is solved again. Each stall raises the fill-in limit, which guarantees termination.
"""

from itertools import combinations_with_replacement, count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from footfall.operators.elimination import eliminate_nodes, back_substitute
from footfall.operators.joins import join_lookup
from footfall.storage import checkpoint_dataframe, materialize

# The latest terms of the series, oldest first. The ``settled`` column holds the sum of all earlier terms.
_TERM_COLUMNS = [f"term_{i}" for i in range(10)]

# All term columns must be populated before a convergence check.
STEPS_PER_CHECK = len(_TERM_COLUMNS) + 2

# Convergence has stalled if the residual exceeds this fraction of the residual at the previous check.
STALL_THRESHOLD = 0.25


def solve_fixed_point(
    nodes: DataFrame, edges: DataFrame, tolerance: float, max_fill: int = 16
) -> DataFrame:
    """Solve for the ``value`` of each ``node``: its ``base`` plus the weighted sum of values over its incoming edges.

    ``nodes`` has ``node`` and ``base``; ``edges`` has ``source``, ``target`` and ``weight``.
    """
    if (values := _sum_series(nodes, edges, tolerance)) is not None:
        return values
    constants = nodes.select(col("node").alias("target"), col("base").alias("weight"))
    reduced, eliminated = eliminate_nodes(
        edges.unionByName(constants, allowMissingColumns=True), max_fill
    )
    is_constant = col("source").isNull()
    nodes = reduced.filter(is_constant).select("target", "weight").toDF("node", "base")
    if reduced.filter(~is_constant).isEmpty():
        return back_substitute(nodes.toDF("node", "value"), eliminated)
    return back_substitute(
        solve_fixed_point(
            nodes, reduced.filter(~is_constant), tolerance, 16 * max_fill
        ),
        eliminated,
    )


def _sum_series(
    nodes: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame | None:
    """Sum the series to within ``tolerance``, or return None if convergence stalls."""
    # A zero-weight self-loop carries each node's columns forward, so each iteration reads the state only once.
    self_loops = nodes.select(
        col("node").alias("source"), col("node").alias("target"), lit(1.0).alias("own")
    )
    augmented_edges = materialize(
        edges.unionByName(self_loops, allowMissingColumns=True).fillna(0.0), "routes"
    )
    zeros = (lit(0.0).alias(name) for name in ("settled", *_TERM_COLUMNS[:-1]))
    state = nodes.select("node", *zeros, col("base").alias(_TERM_COLUMNS[-1]))
    prev_residual = np.inf
    for steps in count(STEPS_PER_CHECK, STEPS_PER_CHECK):
        for _ in range(STEPS_PER_CHECK):
            state = _next_term(state, augmented_edges)
        state = checkpoint_dataframe(state)
        weights, residual = _fit_extrapolation(state)
        if residual * (steps + 1) <= tolerance:
            return state.select(
                "node",
                (col("settled") + _weighted_sum(weights, _TERM_COLUMNS[:-1])).alias(
                    "value"
                ),
            )
        if residual > STALL_THRESHOLD * prev_residual:
            return None
        prev_residual = residual


def _next_term(state: DataFrame, augmented_edges: DataFrame) -> DataFrame:
    return (
        join_lookup(
            augmented_edges,
            state.withColumnRenamed("node", "source"),
            ["source"],
            "inner",
        )
        .groupBy(col("target").alias("node"))
        .agg(
            expr(f"sum(own * (settled + {_TERM_COLUMNS[0]})) AS settled"),
            *(
                expr(f"sum(own * {newer}) AS {older}")
                for older, newer in pairwise(_TERM_COLUMNS)
            ),
            expr(f"sum(weight * {_TERM_COLUMNS[-1]}) AS {_TERM_COLUMNS[-1]}"),
        )
    )


def _fit_extrapolation(state: DataFrame) -> tuple[np.ndarray, float]:
    """Return extrapolation weights for all but the newest term, and their maximum residual relative to the sum.

    Only the small Gram matrix of the least-squares fit is collected to the driver. Unit weights (the plain
    series) are also evaluated, so the result is never worse than without extrapolation.
    """
    diff_columns = [f"drop_{i}" for i in range(len(_TERM_COLUMNS) - 1)]
    normalized = (
        state.withColumn("total", expr(" + ".join(["settled", *_TERM_COLUMNS])))
        .filter("total > 0")
        .selectExpr(
            f"{_TERM_COLUMNS[0]} / total AS oldest",
            *(
                f"({older} - {newer}) / total AS {name}"
                for name, (older, newer) in zip(diff_columns, pairwise(_TERM_COLUMNS))
            ),
        )
    )
    pairs = combinations_with_replacement(normalized.columns, 2)
    dot_products = normalized.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0)" for a, b in pairs)
    ).first()
    gram = np.zeros((len(_TERM_COLUMNS), len(_TERM_COLUMNS)))
    gram[np.triu_indices_from(gram)] = dot_products
    gram += np.triu(gram, 1).T
    candidates = [
        np.linalg.lstsq(gram[1:, 1:], gram[0, 1:])[0],
        np.ones(len(diff_columns)),
    ]

    def max_abs_residual(weights: np.ndarray) -> Column:
        residual = col("oldest") - _weighted_sum(weights, diff_columns)
        return coalesce(F.max(F.abs(residual)), lit(0.0))

    residuals = normalized.agg(*map(max_abs_residual, candidates)).first()
    return min(zip(candidates, residuals), key=lambda candidate: candidate[1])


def _weighted_sum(weights: np.ndarray, columns: list[str]) -> Column:
    return sum(
        col(name) * weight
        for name, weight in zip(columns, weights.tolist(), strict=True)
    )
