"""Sparse Gaussian elimination for ``x = b + A x``, limited to nodes that cause little fill-in.

Equations are rows of ``source``, ``target`` and ``weight``. A null source represents the constant 1,
and every node has such a row. Each pass eliminates an independent set of nodes by substituting their
equations into the remaining ones. A chain or cycle of n nodes is eliminated in about log n passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from footfall.operators.joins import join_lookup, prevent_broadcast
from footfall.storage import materialize


def eliminate_nodes(
    equations: DataFrame, max_fill: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Eliminate nodes with fill-in up to ``max_fill``. Return the remaining equations and those removed in each pass."""
    equations = _remove_self_loops(equations)
    eliminated_by_pass = []
    while not (
        pivots := _select_independent_nodes(
            equations, max_fill, seed=len(eliminated_by_pass)
        )
    ).isEmpty():
        eliminated = materialize(
            join_lookup(equations, pivots, ["target"], "left_semi"), "solved"
        )
        substitutions = eliminated.select("target", "source", "weight").toDF(
            "source", "origin", "factor"
        )
        paths = join_lookup(equations, pivots, ["target"], "left_anti").join(
            prevent_broadcast(substitutions), "source", "left"
        )
        source = when(col("factor").isNull(), col("source")).otherwise(col("origin"))
        weight = col("weight") * coalesce("factor", lit(1.0))
        equations = _remove_self_loops(
            paths.select(source.alias("source"), "target", weight.alias("weight"))
        )
        eliminated_by_pass.append(eliminated)
    return equations, eliminated_by_pass


def back_substitute(
    values: DataFrame, eliminated_by_pass: list[DataFrame]
) -> DataFrame:
    """Append ``node`` and ``value`` for every node removed by ``eliminate_nodes``. Relative errors do not grow."""
    for eliminated in reversed(eliminated_by_pass):
        joined = join_lookup(eliminated, values.toDF("source", "value"), ["source"])
        solved = joined.groupBy("target").agg(
            F.sum(col("weight") * coalesce("value", lit(1.0))).alias("value")
        )
        values = values.union(materialize(solved, "values"))
    return values


def _remove_self_loops(equations: DataFrame) -> DataFrame:
    """Sum parallel edges and remove self-loops by solving each equation for its target node."""
    is_self_loop = col("source").eqNullSafe(col("target"))
    self_loops = (
        equations.filter(is_self_loop)
        .groupBy("target")
        .agg(F.sum("weight").alias("loop"))
    )
    edges = (
        equations.filter(~is_self_loop)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    weight = col("weight") / (1 - coalesce("loop", lit(0.0)))
    solved = join_lookup(edges, self_loops, ["target"]).select(
        "source", "target", weight.alias("weight")
    )
    return materialize(solved, "equations")


def _select_independent_nodes(
    equations: DataFrame, max_fill: int, seed: int
) -> DataFrame:
    """Return, as ``target``, the candidates (fill-in up to ``max_fill``) that hash lower than all adjacent candidates."""
    edges = equations.filter(col("source").isNotNull())
    adjacency = edges.selectExpr(
        "stack(2, target, source, 1, source, target, 0) AS (node, neighbour, is_in)"
    )
    fill_in = F.sum("is_in").cast("double") * F.sum(1 - col("is_in"))
    candidates = (
        adjacency.groupBy("node")
        .agg(fill_in.alias("fill"))
        .filter(col("fill") <= max_fill)
    )
    node_key, neighbour_key = (
        struct(xxhash64(lit(seed), name), col(name).alias("end"))
        for name in ("node", "neighbour")
    )
    excluded = join_lookup(
        adjacency.filter(neighbour_key < node_key),
        candidates.toDF("neighbour", "fill"),
        ["neighbour"],
        "left_semi",
    )
    return candidates.join(
        excluded.select("node").distinct(), "node", "left_anti"
    ).select(col("node").alias("target"))
