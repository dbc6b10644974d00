"""Product recommendations based on association rules and popularity."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.analytics.baskets import build_order_baskets
from tillhouse.functions.money import zero_if_null
from tillhouse.models.sales import sold_lines
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.frames import (
    repartition_by_workload,
    replicate_rows,
    union_by_name,
)
from tillhouse.operators.joins import is_hot_key, skew_join
from tillhouse.operators.ordered import with_rank
from tillhouse.storage.scratch import materialize

# Minimum support count for a rule, and minimum increase in the probability of its consequent.
_MIN_BASKETS = 3
_MIN_UPLIFT = 0.02

# Pseudo-count added to the confidence denominator to dampen noisy estimates for rare products.
_SHRINKAGE = 10

# Weight of rule uplift in the score, relative to popularity (a product's share of all buyers).
_RULE_WEIGHT = 0.5


def recommend_products(
    lines: DataFrame, orders: DataFrame, cutoff: date, offers: int = 10
) -> DataFrame:
    """Return the top ``offers`` unpurchased products for each customer, using only sales before the cutoff.

    A product's score is its share of all buyers plus the weighted uplift of every rule linking one of the customer's
    purchases to it. Products without a matching rule rank on popularity alone, so scoring only the rule consequents
    and the most popular unpurchased products gives the exact top N over the whole catalogue.
    """
    sales = sold_lines(
        lines.where(col("quantity") > 0), orders, last=cutoff - timedelta(days=1)
    )
    purchases = materialize(
        sales.select("customer_id", "order_id", "product_id", "quantity").dropna()
    )
    key_cols = ["customer_id", "product_id"]
    customer_products = materialize(purchases.select(key_cols).distinct())
    customers = materialize(
        customer_products.groupBy("customer_id").agg(count("*").alias("products"))
    )
    buyer_counts = customer_products.groupBy("product_id").agg(
        count("*").alias("buyers")
    )
    popularity = materialize(
        with_rank(buyer_counts, "place", order=[desc("buyers"), "product_id"])
    )

    consequent_buyers = popularity.select(col("product_id").alias("suggests"), "buyers")
    rules = materialize(
        skew_join(
            _mine_association_rules(build_order_baskets(purchases)),
            consequent_buyers,
            "suggests",
        )
    )
    rule_candidates = skew_join(customer_products, rules, "product_id").select(
        "customer_id", col("suggests").alias("product_id"), "buyers", "uplift"
    )
    # The top (products + offers) popularity ranks are guaranteed to include enough unpurchased products.
    top_ranks = replicate_rows(customers, col("products") + offers, "place")
    num_rank_rows = _collect_sum(customers, col("products") + offers)
    popular_candidates = skew_join(top_ranks, popularity, "place").select(
        *key_cols, "buyers"
    )

    # Keys rarely repeat within an input partition, so skip map-side aggregation and aggregate after the shuffle.
    # This keeps each customer's candidates in one task, except for hot keys, which are spread by product.
    signals = union_by_name(
        [
            rule_candidates,
            popular_candidates,
            customer_products.withColumn("owned", lit(True)),
        ]
    )
    signals = signals.withColumn(
        "lane", when(is_hot_key(customer_products, "customer_id"), col("product_id"))
    )
    num_rule_matches = _collect_sum(
        skew_join(rules.select("product_id"), popularity, "product_id"), col("buyers")
    )
    candidates = (
        repartition_by_workload(
            signals, num_rule_matches + 2 * num_rank_rows, "customer_id", "lane"
        )
        .groupBy(*key_cols, "lane")
        .agg(
            F.max("buyers").alias("buyers"),
            F.sum("uplift").alias("uplift"),
            F.max("owned").alias("owned"),
        )
        .where(isnull("owned"))
    )
    score = col("buyers") / customers.count() + _RULE_WEIGHT * zero_if_null("uplift")
    # Spark also applies the rank limit before the shuffle, so the walk-in account does not cause skew.
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    )
    return (
        candidates.withColumn("score", score)
        .withColumn("offer_rank", rank)
        .where(col("offer_rank") <= offers)
        .select("customer_id", col("offer_rank").cast("long"), "product_id")
    )


def _collect_sum(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _mine_association_rules(baskets: Baskets) -> DataFrame:
    """Mine ``product_id`` -> ``suggests`` rules, where ``uplift`` is confidence minus the consequent's base rate.

    ``uplift`` is a decimal so that its sums, and therefore the ranking, do not depend on row order.
    """
    num_baskets = baskets.count()
    rule_structs = [
        struct(
            col(antecedent).alias("product_id"),
            col(consequent).alias("suggests"),
            (
                col("baskets") / (col(f"support_{antecedent}") + _SHRINKAGE)
                - col(f"support_{consequent}") / num_baskets
            )
            .cast("decimal(8,7)")
            .alias("uplift"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    pairs = baskets.with_supports(baskets.frequent_pairs(_MIN_BASKETS))
    return pairs.select(inline(array(*rule_structs))).where(
        col("uplift") >= _MIN_UPLIFT
    )
