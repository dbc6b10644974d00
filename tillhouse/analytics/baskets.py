"""Market basket analysis. A basket is the set of products with a positive quantity in one order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, get, lit, size

from tillhouse.functions.money import zero_if_null, safe_divide
from tillhouse.operators.baskets import Baskets, frequent_sets
from tillhouse.operators.centrality import BasketGraph, pagerank
from tillhouse.operators.components import connected_components
from tillhouse.storage.scratch import materialize


def build_order_baskets(order_lines: DataFrame) -> Baskets:
    """Build baskets from current order lines, materialized once for reuse by the functions in this module."""
    basket_items = (
        order_lines.where(col("quantity") > 0).select("order_id", "product_id").dropna()
    )
    return Baskets.of(basket_items.toDF("basket", "item"))


def find_product_pairs(baskets: Baskets, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets``, with lift and confidence in both directions."""
    pair_support = col("baskets")
    support_a = col("support_a")
    support_b = col("support_b")
    return baskets.with_supports(baskets.frequent_pairs(min_baskets)).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        pair_support,
        safe_divide(pair_support, support_a).alias("confidence_a_to_b"),
        safe_divide(pair_support, support_b).alias("confidence_b_to_a"),
        (
            safe_divide(pair_support, support_a)
            * safe_divide(lit(baskets.count()), support_b)
        ).alias("lift"),
    )


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int = 10, max_size: int = 4
) -> DataFrame:
    """Return bundle candidates: itemsets of 2 to ``max_size`` products with support of at least ``min_baskets``."""
    product_cols = [
        get("items", index).alias(f"product_{index + 1}") for index in range(max_size)
    ]
    itemsets = frequent_sets(baskets, min_baskets, max_size)
    return itemsets.select(
        *product_cols, size("items").cast("long").alias("set_size"), "baskets"
    )


def product_families(
    baskets: Baskets, min_baskets: int = 5, max_inverse_jaccard: int = 20
) -> DataFrame:
    """Assign each product to a family, defined as its connected component in the co-purchase graph.

    An edge requires at least ``min_baskets`` shared baskets and Jaccard similarity >= ``1 / max_inverse_jaccard``.
    """
    pairs = baskets.with_supports(baskets.frequent_pairs(min_baskets))
    union_size = col("support_a") + col("support_b") - col("baskets")
    edges = materialize(
        pairs.where(col("baskets") * max_inverse_jaccard >= union_size).select("a", "b")
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    families = connected_components(
        baskets.supports().select(col("item").alias("node")), edges
    )
    families_with_degrees = families.join(degrees, "node", "left").withColumn(
        "count", zero_if_null("count")
    )
    return families_with_degrees.toDF("product_id", "family_id", "family_size", "links")


def compute_copurchase_pagerank(baskets: Baskets, damping: float = 0.85) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared basket count."""
    return pagerank(BasketGraph(baskets), damping).withColumnRenamed(
        "item", "product_id"
    )
