"""Customer analytics: profiles, segment migration, retention and churn.

Orders are heavily skewed toward the walk-in account, so they are always pre-aggregated before any per-customer
processing. Window functions then process at most one row per customer per calendar day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    first,
    inline,
    lag,
    lead,
    median,
    min_by,
    struct,
    trunc,
    when,
)

from tillhouse.functions.dates import days_until, to_month_index
from tillhouse.functions.money import (
    MONEY_TYPE,
    zero_if_null,
    safe_divide,
    sum_amount,
    sum_amount_or_zero,
)
from tillhouse.functions.rules import VALUE_TIERS, ValueTiers
from tillhouse.models.customers import RFM_MEASURES, customers_segmentation
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import with_rank
from tillhouse.operators.scoring import Measure, with_scores
from tillhouse.storage.scratch import materialize


def compute_spend_scores(sales: DataFrame, buckets: int = 10) -> DataFrame:
    """Return each customer's lifetime spend and quantile bucket. The highest spenders score ``buckets``."""
    spend = materialize(
        sales.groupBy("customer_id").agg(
            sum_amount("total_order_amount").alias("total_spend")
        )
    )
    return with_scores(
        spend,
        "customer_id",
        {"spend_score": Measure("total_spend", "desc")},
        buckets,
        best_high=True,
    )


def summarize_rfm_cells(rfm: DataFrame) -> DataFrame:
    """Return customer count, spend and share of total spend for each combination of RFM scores."""
    cells = rfm.groupBy(*RFM_MEASURES).agg(
        count("*").alias("customers"),
        sum_amount_or_zero("total_spend").alias("total_spend"),
    )
    return cells.withColumn(
        "spend_share",
        safe_divide(col("total_spend"), rfm.agg(sum_amount("total_spend")).scalar()),
    )


def churn_watchlist(
    sales: DataFrame,
    customers: DataFrame,
    as_of: date,
    inactive_days: int = 90,
    tiers: ValueTiers = VALUE_TIERS,
) -> DataFrame:
    """Rank high-value customers inactive for over ``inactive_days`` by spend per region, with current contact info."""
    lapsed = customers_segmentation(
        sales.dropna(subset="customer_id"), as_of, tiers
    ).where(
        (col("total_spend") >= tiers.high_from)
        & (col("days_since_last_order") > inactive_days)
    )
    watchlist = lapsed.join(customers, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "email",
        "region",
        "total_spend",
        "days_since_last_order",
    )
    return with_rank(
        watchlist,
        "region_rank",
        by=["region"],
        order=[desc("total_spend"), "customer_id"],
    )


def segment_migration(
    sales: DataFrame, since: date, as_of: date, tiers: ValueTiers = VALUE_TIERS
) -> DataFrame:
    """Count customers by their tier at ``since`` ('New' if they had no orders yet) and their tier at ``as_of``."""
    in_baseline = col("order_date") <= since
    spend = (
        _filter_customer_sales_as_of(sales, as_of)
        .groupBy("customer_id")
        .agg(
            bool_or(in_baseline).alias("was_customer"),
            F.sum(when(in_baseline, col("total_order_amount"))).alias("spend_then"),
            F.sum("total_order_amount").alias("spend_now"),
        )
    )
    return spend.groupBy(
        when(col("was_customer"), tiers.segment(col("spend_then")))
        .otherwise("New")
        .alias("from_segment"),
        tiers.segment(col("spend_now")).alias("to_segment"),
    ).agg(
        count("*").alias("customers"),
        sum_amount(zero_if_null("spend_now") - zero_if_null("spend_then")).alias(
            "spend_added"
        ),
    )


def cohort_retention(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly retention and revenue from current sales, with cohorts defined by first purchase month."""
    customer_months = (
        _filter_customer_sales_as_of(sales, as_of)
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("total_order_amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        to_month_index(col("month")) - to_month_index(col("cohort_month"))
    ).cast("long")
    activity = customer_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        count("*").alias("active_customers"),
        sum_amount_or_zero("spend").alias("revenue"),
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide(col("active_customers"), cohort_size).alias("retention"),
        "revenue",
    )


def compute_monthly_buyer_flows(sales: DataFrame, as_of: date) -> DataFrame:
    """Break down the month-over-month change in active buyers, using current sales.

    Active buyers are new, retained from the previous month, or returning after a gap. Buyers from the previous
    month with no purchase this month count as lapsed.
    """
    month = col("sales_month")
    window = Window.partitionBy("customer_id").orderBy("sales_month")
    prev_active = lag(month).over(window)
    next_active = lead(month).over(window)
    next_month = add_months(month, 1)
    status = when(prev_active.isNull(), "new").when(
        add_months(prev_active, 1) == month, "retained"
    )
    customer_months = (
        _filter_customer_sales_as_of(sales, as_of)
        .select("customer_id", trunc("order_date", "month").alias("sales_month"))
        .distinct()
        .select(
            month,
            status.otherwise("returning").alias("flow"),
            next_active.eqNullSafe(next_month).alias("stays"),
        )
    )
    lapse_event = struct(
        next_month.alias("sales_month"), when(~col("stays"), "lapsed").alias("flow")
    )
    flows = customer_months.select(
        inline(array(struct(month, "flow"), lapse_event))
    ).where(month <= as_of)
    flow = col("flow")
    active_flows = ["new", "retained", "returning"]
    return flows.groupBy(month).agg(
        count_if(flow.isin(active_flows)).alias("active_customers"),
        *(
            count_if(flow == flow_type).alias(f"{flow_type}_customers")
            for flow_type in (*active_flows, "lapsed")
        ),
    )


def compute_purchase_intervals(sales: DataFrame, as_of: date) -> DataFrame:
    """Summarize days between purchase dates per repeat customer in current sales, and flag overdue customers."""
    prev_order_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    purchase_dates = (
        _filter_customer_sales_as_of(sales, as_of)
        .select("customer_id", "order_date")
        .distinct()
    )
    return (
        purchase_dates.withColumn(
            "gap", datediff("order_date", prev_order_date).cast("long")
        )
        .where(col("gap").isNotNull())
        .groupBy("customer_id")
        .agg(
            (count("*") + 1).alias("purchase_days"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            days_until(as_of, F.max("order_date")).alias("days_away"),
        )
        .withColumn("overdue", col("days_away") > col("max_gap"))
    )


def customer_profile(
    customers: DataFrame, orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return spend, home store and top category per customer, including non-buyers. All inputs must be current."""
    orders = orders.dropna(subset="customer_id")
    store_totals = orders.groupBy("customer_id", "store_id").agg(
        count("*").alias("orders"), F.sum("total_order_amount").alias("spend")
    )
    order_stats = store_totals.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("spend").alias("spend"),
        _weighted_mode("store_id", "orders").alias("store"),
    )

    purchases = skew_join(
        order_lines.where(col("quantity") > 0),
        orders.select("order_id", "customer_id"),
        "order_id",
    )
    product_totals = (
        purchases.dropna(subset="product_id")
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    product_stats = (
        skew_join(
            product_totals,
            products.select("product_id", "category"),
            "product_id",
            "left",
        )
        .groupBy("customer_id", "category")
        .agg(count("*").alias("products"), F.sum("units").alias("units"))
        .groupBy("customer_id")
        .agg(
            F.sum("products").alias("products"),
            _weighted_mode("category", "units").alias("category"),
        )
    )
    return (
        customers.join(order_stats, "customer_id", "left")
        .join(product_stats, "customer_id", "left")
        .select(
            "customer_id",
            "region",
            zero_if_null("orders").alias("order_count"),
            zero_if_null("spend").cast(MONEY_TYPE).alias("total_spend"),
            col("store").alias("home_store_id"),
            zero_if_null("products").alias("distinct_products"),
            col("category").alias("top_category"),
        )
    )


def _filter_customer_sales_as_of(sales: DataFrame, as_of: date) -> DataFrame:
    return sales.where(col("customer_id").isNotNull() & (col("order_date") <= as_of))


def _weighted_mode(value_col: str, weight_col: str) -> Column:
    """Return an aggregate that selects the non-null value with the highest weight, or the smallest such on ties."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col(weight_col), value_col))
    )
