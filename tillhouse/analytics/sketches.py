"""Approximate aggregates from mergeable sketches. Each sketch is built map-side and has a bounded size."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    transform,
    trunc,
    when,
    year,
)

from tillhouse.defaults import TRADING_DAYS
from tillhouse.functions.dates import day_window_start, month_start_of
from tillhouse.functions.money import zero_if_null
from tillhouse.models.staging import calendar
from tillhouse.operators.frames import repartition_for_fanout, union_by_name
from tillhouse.operators.ordered import with_rank
from tillhouse.operators.scoring import Measure
from tillhouse.sources.schemas import LOADED_AT

# Log2 of the sketch sizes. Both give a standard error of about 0.8%.
HLL_BITS = 14
THETA_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Every map task emits a sketch per store. Salting spreads each store's merge across this many buckets.
_MERGE_BUCKETS = 128

# Stores are paired in blocks of this size, so a sketch is shuffled once per block instead of once per pair.
_STORES_PER_BLOCK = 16


def buyer_sketches(sales: DataFrame) -> DataFrame:
    """Count order rows and build a HyperLogLog sketch of ``buyers`` for each store and month."""
    return (
        sales.dropna(subset=["customer_id", "store_id", "order_date"])
        .groupBy("store_id", trunc("order_date", "month").alias("sales_month"))
        .agg(
            count("*").alias("order_rows"),
            hll_sketch_agg("customer_id", HLL_BITS).alias("buyers"),
        )
    )


def rollup_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by store-month, store, month and overall from :func:`buyer_sketches` output."""
    group_cols = ["store_id", "sales_month"]
    aggregates = [
        zero_if_null(F.sum("order_rows")).alias("order_rows"),
        _estimate_distinct_buyers().alias("approx_buyers"),
    ]
    # Unlike a cube, a global aggregate returns the grand total row even when there are no orders.
    return union_by_name(
        [
            sketches.groupingSets(
                [group_cols, group_cols[:1], group_cols[1:]], *group_cols
            ).agg(*aggregates),
            sketches.agg(*aggregates),
        ]
    )


def estimate_active_customers(
    sales: DataFrame, as_of: date, days: int = TRADING_DAYS, window_days: int = 90
) -> DataFrame:
    """Estimate the number of active customers for each of the ``days`` up to ``as_of``.

    A customer is active if they ordered on that day or in the preceding ``window_days``. One sketch is built per day,
    and the calendar is split into window-sized blocks. Each sliding window is then a suffix of one block plus a prefix
    of the next, both computed with cumulative unions within the blocks.
    """
    block_size = window_days + 1
    start_date = day_window_start(as_of, days)
    lookback_start = start_date - timedelta(days=window_days)
    order_sketches = (
        sales.dropna(subset="customer_id")
        .where(col("order_date").between(lookback_start, as_of))
        .groupBy(col("order_date").alias("date_id"))
        .agg(
            count("*").alias("order_rows"),
            hll_sketch_agg("customer_id", HLL_BITS).alias("buyers"),
        )
    )
    daily_sketches = calendar(sales.sparkSession, as_of, days + window_days).join(
        order_sketches, "date_id", "left"
    )

    day = col("date_id")
    day_index = datediff("date_id", lit(lookback_start))
    block_window = Window.partitionBy(floor(day_index / block_size))

    def accumulate_sketches(window_end: Column, sort_order: Column) -> DataFrame:
        cumulative_window = block_window.orderBy(sort_order)
        order_rows = F.sum("order_rows").over(cumulative_window)
        # An empty union has the default sketch size and cannot be merged with the other sketches.
        buyers = when(order_rows > 0, hll_union_agg("buyers").over(cumulative_window))
        return daily_sketches.withColumns(
            {"activity_date": window_end, "order_rows": order_rows, "buyers": buyers}
        )

    # A window aligned with a block is fully covered by the prefix, so skip its suffix.
    partial_windows = [
        accumulate_sketches(day, day.asc()),
        accumulate_sketches(day + window_days, day.desc()).where(
            day_index % block_size > 0
        ),
    ]
    return (
        union_by_name(partial_windows)
        .where(col("activity_date").between(start_date, as_of))
        .groupBy("activity_date")
        .agg(
            zero_if_null(F.sum("order_rows")).alias("order_rows"),
            _estimate_distinct_buyers().alias("approx_customers"),
        )
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate p50, p90 and p99 of order value per store and year."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    amount = col("total_order_amount")
    # The sketch uses floating point, so convert to integer cents to avoid rounding errors.
    quantile_cents = percentile_approx(
        (amount * 100).cast("long"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    store_year_stats = (
        sales.where(amount.isNotNull())
        .groupBy("store_id", year("order_date").cast("long").alias("year"))
        .agg(
            count("*").alias("order_rows"),
            F.min(amount).alias("min_amount"),
            quantile_cents.alias("cents"),
            F.max(amount).alias("max_amount"),
        )
    )
    amount_type = sales.schema["total_order_amount"].dataType
    estimates = [
        (get("cents", index).cast("decimal(20,0)") / 100).cast(amount_type).alias(name)
        for index, name in enumerate(quantiles)
    ]
    return store_year_stats.select(
        "store_id", "year", "order_rows", "min_amount", *estimates, "max_amount"
    )


def estimate_score_thresholds(
    df: DataFrame, scores: Mapping[str, Measure], num_buckets: int = 5
) -> DataFrame:
    """Estimate the inclusive threshold (``worst_value``) of every ``bucket`` except the last, for each ``score``."""
    quantiles = [bucket / num_buckets for bucket in range(1, num_buckets)]

    def estimate_cutoffs(measure: Measure) -> Column:
        cutoffs = percentile_approx(
            _best_first_sort_key(measure), quantiles, QUANTILE_ACCURACY
        )
        return transform(cutoffs, lambda cutoff: cutoff * _sort_sign(measure))

    cutoffs_by_score = df.agg(
        *(estimate_cutoffs(measure).alias(name) for name, measure in scores.items())
    )
    exploded = cutoffs_by_score.unpivot([], list(scores), "score", "cuts").select(
        "score", posexplode("cuts")
    )
    return exploded.select(
        "score", (col("pos") + 1).alias("bucket"), col("col").alias("worst_value")
    )


def with_threshold_scores(
    df: DataFrame, thresholds: DataFrame, scores: Mapping[str, Measure]
) -> DataFrame:
    """Score rows from 1 (best) using stored :func:`estimate_score_thresholds` output. Equal values get equal scores."""
    cutoffs = thresholds.collect()
    score_cols = {}
    for name, measure in scores.items():
        cutoff_checks = [
            _best_first_sort_key(measure) > cutoff.worst_value * _sort_sign(measure)
            for cutoff in cutoffs
            if cutoff.score == name
        ]
        score_cols[name] = sum(
            (is_worse.cast("long") for is_worse in cutoff_checks), lit(1).cast("long")
        )
    return df.withColumns(score_cols)


def find_heavy_hitter_products(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find products that account for at least ``min_share`` of a load month's order lines.

    Uses one frequent-items sketch per month instead of an exact count per product, so the result may include false
    positives with a share above half of ``min_share``.
    """
    # The sketch's error in a share is below 3.5 / max_items_tracked, which is less than a quarter of ``min_share``.
    max_items_tracked = round(16 / min_share)
    k = round(2 / min_share)
    top_products = expr(f"approx_top_k(product_id, {k}, {max_items_tracked})")
    monthly_top_products = (
        lines.dropna(subset="product_id")
        .groupBy(month_start_of(LOADED_AT).alias("load_month"))
        .agg(count("*").alias("month_lines"), top_products.alias("top"))
    )
    return (
        monthly_top_products.select(
            "load_month",
            "month_lines",
            inline("top").alias("product_id", "approx_lines"),
        )
        .where(col("approx_lines") >= col("month_lines") * (0.75 * min_share))
        .select("load_month", "product_id", "month_lines", "approx_lines")
    )


def estimate_store_overlap(sales: DataFrame) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of stores.

    The output is inherently quadratic in the number of stores. Pairs are built from one theta sketch per store, so
    their cost does not grow with the number of orders or customers.
    """
    sketches = (
        sales.dropna(subset=["store_id", "customer_id"])
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("store_id", "lane")
        .agg(theta_sketch_agg("customer_id", THETA_BITS).alias("customers"))
        .groupBy("store_id")
        .agg(theta_union_agg("customers", THETA_BITS).alias("customers"))
    )
    stores = with_rank(sketches, "place", order=["store_id"])
    stores = stores.select(
        "store_id", "customers", expr(f"(place - 1) div {_STORES_PER_BLOCK}")
    )
    last_block = lit((stores.count() - 1) // _STORES_PER_BLOCK)
    left = stores.toDF("store_a", "of_a", "row").withColumn(
        "column", explode(sequence("row", last_block))
    )
    right = stores.toDF("store_b", "of_b", "column").withColumn(
        "row", explode(sequence(lit(0), "column"))
    )
    join_keys = ["row", "column"]
    # Force a sort-merge join: the planner ignores sketch size and replication, and would broadcast every copy.
    joined = (
        repartition_for_fanout(left, *join_keys)
        .hint("merge")
        .join(repartition_for_fanout(right, *join_keys), join_keys)
    )
    pairs = joined.where(col("store_a") < col("store_b"))
    estimates = pairs.select(
        "store_a",
        "store_b",
        theta_sketch_estimate(theta_union("of_a", "of_b", THETA_BITS)).alias(
            "approx_either"
        ),
        theta_sketch_estimate(theta_intersection("of_a", "of_b")).alias(
            "approx_shared"
        ),
    )
    return estimates.withColumn(
        "approx_shared", least("approx_shared", "approx_either")
    )


def _estimate_distinct_buyers() -> Column:
    return hll_sketch_estimate(hll_union_agg("buyers"))


def _sort_sign(measure: Measure) -> int:
    return 1 if measure.order == "asc" else -1


def _best_first_sort_key(measure: Measure) -> Column:
    return col(measure.column).cast("double") * _sort_sign(measure)
