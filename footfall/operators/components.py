"""Connected components by randomised contraction.

In each pass every node picks as its leader the node with the lowest hash among itself and its neighbours,
and the graph is contracted to the leaders. It shrinks by a constant factor regardless of topology, so a
chain of n edges takes about log n passes, each cheaper than the last (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from footfall.operators.joins import join_lookup
from footfall.storage import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for every node that is connected to another.

    ``raw_edges`` has two non-null columns of the same type. Edge direction and duplicates are ignored.
    """
    edges = _deduplicate_edges(raw_edges.toDF("a", "b"))
    leaders_by_pass = []
    while not edges.isEmpty():
        leaders = _assign_leaders(edges, seed=len(leaders_by_pass))
        leaders_by_pass.append(leaders)
        with_leader_a = join_lookup(edges, leaders.toDF("a", "leader_a"), ["a"])
        with_leaders = join_lookup(with_leader_a, leaders.toDF("b", "leader_b"), ["b"])
        edges = _deduplicate_edges(
            with_leaders.select("leader_a", "leader_b").toDF("a", "b")
        )

    components = edges.limit(0).toDF("node", "component")
    for leaders in reversed(leaders_by_pass):
        joined = join_lookup(
            leaders, components.toDF("leader", "component"), ["leader"]
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate undirected edges, then materialize the result to truncate the lineage."""
    ordered = edges.filter(col("a") != col("b")).select(
        least("a", "b"), greatest("a", "b")
    )
    return materialize(ordered.toDF("a", "b").distinct(), "edges")


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: the node with the lowest hash among itself and its neighbours."""
    priorities = (
        struct(xxhash64(lit(seed), name).alias("lot"), col(name).alias("node"))
        for name in "ab"
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least(*priorities).alias("winner")
    )
    return endpoints.groupBy("node").agg(F.min("winner")["node"].alias("leader"))
