"""Product revenue analysis and bestseller rankings. All inputs must be deduplicated to their current rows."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, trunc, when

from tillhouse.functions.dates import month_window_start
from tillhouse.functions.money import (
    line_net_amount,
    zero_if_null,
    prorate,
    safe_divide,
    sum_amount,
    sum_amount_or_zero,
)
from tillhouse.models.sales import sold_lines
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import with_preceding


def classify_products_abc(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive net revenue and assign ABC classes by the revenue share of higher-ranked products."""
    revenue = col("net_revenue")
    preceding_revenue = col("revenue_ahead")
    total_revenue = col("whole")
    per_product = (
        lines.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(sum_amount(line_net_amount()).alias("net_revenue"))
    )
    cumulative_measures = {"products_ahead": lit(1), "revenue_ahead": revenue}
    ranked = with_preceding(
        per_product.where(revenue > 0),
        "sum",
        cumulative_measures,
        order=[revenue.desc(), "product_id"],
    )
    abc_class = (
        when(preceding_revenue * 100 < total_revenue * a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn("whole", ranked.agg(sum_amount(revenue)).scalar()).select(
        "product_id",
        "net_revenue",
        (col("products_ahead") + 1).alias("revenue_rank"),
        safe_divide(preceding_revenue + revenue, total_revenue).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def rank_bestsellers(
    lines: DataFrame, orders: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` products by net units for each store, month and category.

    Spark also applies the rank limit before the shuffle, so each task shuffles few rows even for a large group.
    """
    monthly_units = (
        sold_lines(lines, orders)
        .dropna(subset="store_id")
        .groupBy(
            "store_id", trunc("order_date", "month").alias("sales_month"), "product_id"
        )
        .agg(F.sum("quantity").alias("units"))
        .where(col("units") > 0)
    )
    partition_cols = ["store_id", "sales_month", "category"]
    product_rank = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("units"), "product_id")
    )
    return (
        skew_join(
            monthly_units, products.select("product_id", "category"), "product_id"
        )
        .withColumn("product_rank", product_rank)
        .where(col("product_rank") <= top_n)
        .select(
            *partition_cols, col("product_rank").cast("long"), "product_id", "units"
        )
    )


def compute_revenue_bridge(
    lines: DataFrame, orders: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Decompose each category's year-over-year net revenue change for the twelve months to ``as_of``.

    For products with positive net units in both years, ``volume_effect`` is the change in units at the prior-year
    average price and ``price_effect`` is the remainder. All other products contribute to ``assortment_effect``. The
    three effects sum exactly to the total change.
    """
    year_start = month_window_start(as_of, 12)
    sales_lines = sold_lines(
        lines.where(line_net_amount().isNotNull()),
        orders,
        first=month_window_start(as_of, 24),
        last=as_of,
    )
    period_filters = {
        "before": col("order_date") < year_start,
        "after": col("order_date") >= year_start,
    }
    per_product = sales_lines.groupBy("product_id").agg(
        *(
            zero_if_null(F.sum(when(in_period, col("quantity")))).alias(
                f"units_{period}"
            )
            for period, in_period in period_filters.items()
        ),
        *(
            sum_amount_or_zero(when(in_period, line_net_amount())).alias(
                f"revenue_{period}"
            )
            for period, in_period in period_filters.items()
        ),
    )
    units_before = col("units_before")
    units_after = col("units_after")
    sold_in_both_years = (units_before > 0) & (units_after > 0)
    revenue_change = col("revenue_after") - col("revenue_before")
    volume_effect = when(
        sold_in_both_years,
        prorate(col("revenue_before"), units_after - units_before, units_before),
    )
    measures = {
        "revenue_before": col("revenue_before"),
        "volume_effect": volume_effect,
        "price_effect": revenue_change - volume_effect,
        "assortment_effect": when(~sold_in_both_years, revenue_change),
        "revenue_after": col("revenue_after"),
    }
    categorised = per_product.join(
        products.select("product_id", "category"), "product_id", "left"
    )
    return categorised.groupBy("category").agg(
        *(sum_amount_or_zero(value).alias(name) for name, value in measures.items())
    )
