"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.operators.frames import explode_both_directions
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize, materialize_and_release


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` (the smallest ``node`` in the component) and ``component_size`` to ``nodes``.

    ``edges`` holds undirected edges between ``a`` and ``b``. Each iteration contracts every node into a nearby leader
    chosen by hash, so even a long chain needs only about log2(length) iterations, and fully contracted components
    drop out immediately. A high-degree node's neighbours are aggregated and joined, never collected into a list.
    """
    remaining_edges = materialize(_simplify_edges(edges))
    leader_mappings = []
    while not remaining_edges.isEmpty():
        leaders = materialize(
            _select_leaders(remaining_edges, seed=len(leader_mappings))
        )
        leader_mappings.append(leaders)
        remaining_edges = materialize_and_release(
            remaining_edges,
            _simplify_edges(
                _replace_with_leaders(
                    _replace_with_leaders(remaining_edges, "a", leaders), "b", leaders
                )
            ),
        )
    if not leader_mappings:
        return nodes.withColumns(
            {"component": col("node"), "component_size": lit(1).cast("long")}
        )

    labels = leader_mappings.pop()
    while leader_mappings:
        labels = _replace_with_leaders(leader_mappings.pop(), "leader", labels)
    labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    node_components = skew_join(labels, components, "leader").drop("leader")
    return nodes.join(node_components, "node", "left").withColumns(
        {
            "component": coalesce("component", "node"),
            "component_size": coalesce("component_size", lit(1)),
        }
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select a ``leader`` for each node that has an edge.

    Each node chooses its neighbour with the smallest hash. Its leader is that neighbour or that neighbour's own
    choice, whichever has the smaller hash. The second hop gives two nodes that choose each other the same leader,
    and likewise all nodes of a star graph.
    """

    def seeded_hash(column: str) -> Column:
        return xxhash64(lit(seed), column)

    neighbours = edges.select(explode_both_directions("node", "choice"))
    choices = neighbours.groupBy("node").agg(
        min_by("choice", seeded_hash("choice")).alias("choice")
    )
    leader = when(
        seeded_hash("choice") < seeded_hash("onward"), col("choice")
    ).otherwise(col("onward"))
    return skew_join(choices, choices.toDF("choice", "onward"), "choice").select(
        "node", leader.alias("leader")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_next"))
    return (
        skew_join(df, lookup, column, "left")
        .withColumn(column, coalesce("_next", column))
        .drop("_next")
    )
