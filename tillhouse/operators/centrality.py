"""Weighted PageRank on the item co-occurrence graph, where an edge's weight is the number of shared baskets."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.operators.baskets import Baskets, join_in_blocks
from tillhouse.operators.frames import (
    explode_both_directions,
    repartition_by_workload,
    union_by_name,
)
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize, materialize_and_release

# An item with more edges than this is a hub, and its adjacency list is split into chunks of about this size.
_LINKS_PER_LIST = 1_000

# A task streams its edges and keeps only one running sum per target item in memory.
_EDGES_PER_TASK = 20_000_000


class BasketGraph:
    """Item co-occurrence graph. Narrow baskets become weighted edges; wide baskets are kept as implicit cliques."""

    def __init__(self, baskets: Baskets):
        self._wide = baskets.wide
        self._edges = materialize(baskets.narrow_pair_counts())

    def degrees(self) -> DataFrame:
        """Return each connected ``item`` with its degree (``neighbours``) and weighted degree (``strength``)."""
        contributions = [
            self._edges.select(
                _explode_endpoints(),
                lit(1).alias("neighbours"),
                col("baskets").alias("strength"),
            )
        ]
        if self._wide is not None:
            contributions += [
                self._wide.select("item", (col("size") - 1).alias("strength")),
                self._wide_neighbours(),
            ]
        totals = [F.sum(name).alias(name) for name in ("neighbours", "strength")]
        return union_by_name(contributions).groupBy("item").agg(*totals)

    @contextmanager
    def links_in_place(self) -> Iterator[None]:
        """Persist the adjacency lists on executor disks, so that :meth:`inflows` shuffles only values and sums."""
        adjacency_lists = self._lists.persist(StorageLevel.DISK_ONLY)
        try:
            adjacency_lists.count()
            yield
        finally:
            adjacency_lists.unpersist()

    def inflows(self, values: DataFrame) -> DataFrame:
        """Return ``inflow`` contributions that total, per ``item``, the weighted sum of its neighbours' ``value``."""
        replicated_values = self._with_parts(values).withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )
        joined = self._lists.join(
            replicated_values.hint("shuffle_hash"), ["item", "part"]
        )
        messages = joined.select(
            "value", "weights", posexplode("targets").alias("place", "item")
        )
        contributions = [
            messages.select(
                "item", (get("weights", "place") * col("value")).alias("inflow")
            )
        ]
        if self._wide is not None:
            basket_items = skew_join(self._wide, values, "item")
            with_basket_totals = skew_join(
                basket_items,
                basket_items.groupBy("basket").agg(F.sum("value").alias("pool")),
                "basket",
            )
            contributions.append(
                with_basket_totals.select(
                    "item", (col("pool") - col("value")).alias("inflow")
                )
            )
        return union_by_name(contributions)

    @cached_property
    def _hubs(self) -> DataFrame:
        num_chunks = ceil(count("*") / _LINKS_PER_LIST).alias("parts")
        return materialize(
            self._edges.select(_explode_endpoints())
            .groupBy("item")
            .agg(num_chunks)
            .where(col("parts") > 1)
        )

    @cached_property
    def _lists(self) -> DataFrame:
        """Adjacency lists of ``targets`` and ``weights``, with one row per ``item`` and chunk (``part``)."""
        edge_count = 2 * self._edges.count()
        keys = ["item", "part"]
        edges = self._with_parts(
            self._edges.select(explode_both_directions("item", "target"), "baskets")
        )
        edges = edges.select(
            "item", pmod(xxhash64("target"), "parts").alias("part"), "target", "baskets"
        )
        edge_list = collect_list(struct("target", "baskets")).alias("links")
        adjacency_lists = (
            repartition_by_workload(edges, edge_count, *keys)
            .groupBy(keys)
            .agg(edge_list)
        )
        materialized = materialize(
            adjacency_lists.selectExpr(
                *keys, "links.target AS targets", "links.baskets AS weights"
            )
        )
        return repartition_by_workload(
            materialized, edge_count, *keys, per_task=_EDGES_PER_TASK
        )

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return skew_join(df, self._hubs, "item", "left").fillna(1, "parts")

    def _wide_neighbours(self) -> DataFrame:
        """Return partial counts that sum, per ``item``, to its ``neighbours`` connected only through wide baskets.

        An item's largest basket (``home``) is counted by its size without being expanded. Items that occur in exactly
        the same baskets share a 128-bit fingerprint (``kind``), so their other baskets are scanned once per group.
        """
        hash_halves = [
            bit_xor(xxhash64(lit(half), "basket")).alias(half)
            for half in ("high", "low")
        ]
        largest_basket = F.max(
            struct(col("size").alias("home_size"), col("basket").alias("home"))
        )
        fingerprints = self._wide.groupBy("item").agg(
            struct(*hash_halves).alias("kind"), largest_basket.alias("largest")
        )
        items = materialize(fingerprints.select("item", "kind", "largest.*"))
        groups = materialize(
            skew_join(self._wide, items, "item")
            .groupBy("basket", "size", "kind", "home")
            .count()
        )

        neighbour_groups = groups.select(
            "basket", "size", col("kind").alias("other"), "count"
        )
        home_neighbours = neighbour_groups.select(col("basket").alias("home"), "other")
        non_home_groups = groups.where(col("basket") != col("home")).drop("count")
        group_pairs = (
            join_in_blocks(non_home_groups, neighbour_groups, ["basket"])
            .drop("basket", "size")
            .distinct()
        )
        extra_neighbours = materialize(
            skew_join(group_pairs, home_neighbours, ["home", "other"], "anti")
        )

        edges = skew_join(self._edges, items.withColumnRenamed("item", "a"), "a")
        edges = skew_join(
            edges, items.select(col("item").alias("b"), col("kind").alias("other")), "b"
        )
        double_counted_edges = [
            skew_join(edges, home_neighbours, ["home", "other"], "semi"),
            skew_join(edges, extra_neighbours, ["kind", "other"], "semi"),
        ]
        contributions = [
            items.withColumn("neighbours", col("home_size") - 1),
            skew_join(
                items,
                extra_neighbours.groupBy("kind").agg(
                    F.sum("count").alias("neighbours")
                ),
                "kind",
            ),
            union_by_name(double_counted_edges).select(
                _explode_endpoints(), lit(-1).alias("neighbours")
            ),
        ]
        return union_by_name(contributions).select("item", "neighbours")


def _explode_endpoints() -> Column:
    return explode(array("a", "b")).alias("item")


def pagerank(
    graph: BasketGraph,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_iterations: int = 200,
) -> DataFrame:
    """Return each item's degrees and PageRank ``score``, with a per-item relative error of at most ``tolerance``.

    With D the weighted degree matrix and W the edge weights, score = D x where (D - damping W) x = (1 - damping) / N.
    The graph is undirected, so the system is symmetric and the conjugate gradient method converges in far fewer
    passes than power iteration. This is the Chronopoulos and Gear (1989) variant, with one pass over the edges per
    iteration. The vectors stay distributed; only three aggregates per iteration are collected to the driver.
    """
    nodes = materialize(graph.degrees())
    node_count, total_strength = nodes.agg(count("*"), F.sum("strength")).first()
    if not node_count:
        return nodes.withColumn("score", lit(0.0))

    teleport = (1 - damping) / node_count
    strength = col("strength")
    residual = col("residual")
    scaled_residual = residual / strength
    matvec = residual - damping * col("inflow")
    materialized = state = nodes.withColumns(
        {
            "x": lit(1 / total_strength),
            "residual": teleport - (1 - damping) / total_strength * strength,
            "direction": lit(0.0),
            "direction_image": lit(0.0),
        }
    )
    metrics = [
        F.sum(residual * scaled_residual).alias("norm"),
        F.sum(matvec * scaled_residual).alias("curve"),
        F.max(F.abs(residual)).alias("worst"),
    ]
    prev_norm = alpha = None
    with graph.links_in_place():
        for _ in range(max_iterations):
            inflows = graph.inflows(
                state.select("item", scaled_residual.alias("value"))
            )
            observation = Observation()
            inflow_totals = inflows.groupBy("item").agg(F.sum("inflow").alias("inflow"))
            with_inflow = state.join(inflow_totals.hint("shuffle_hash"), "item")
            materialized = state = materialize_and_release(
                materialized, with_inflow.observe(observation, *metrics)
            )
            norm, curvature, max_residual = (
                observation.get["norm"],
                observation.get["curve"],
                observation.get["worst"],
            )
            if max_residual <= tolerance * teleport:
                return state.select(
                    *nodes.columns, (col("x") * strength).alias("score")
                )

            beta = norm / prev_norm if prev_norm else 0.0
            alpha = (
                norm / (curvature - beta * norm / alpha)
                if prev_norm
                else norm / curvature
            )
            prev_norm = norm
            direction = scaled_residual + beta * col("direction")
            direction_matvec = matvec + beta * col("direction_image")
            state = state.select(
                *nodes.columns,
                (col("x") + alpha * direction).alias("x"),
                (residual - alpha * direction_matvec).alias("residual"),
                direction.alias("direction"),
                direction_matvec.alias("direction_image"),
            )
    raise ArithmeticError(
        f"PageRank did not reach a relative error of {tolerance} in {max_iterations} steps"
    )
