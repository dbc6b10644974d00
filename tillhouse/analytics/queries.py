"""Report entry points. Each runs against a directory of raw tables or any other raw source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    history,
    identity,
    products,
    replenishment,
    sales,
    sketches,
    slices,
    stock_history,
)
from tillhouse.defaults import AS_OF
from tillhouse.functions.dates import (
    add_months,
    date_of,
    month_window_start,
    month_ends,
)
from tillhouse.functions.rules import STOCK_POLICY
from tillhouse.models.customers import (
    CUSTOMER_HISTORY,
    RFM_MEASURES,
    customers_rfm,
    customers_segmentation,
)
from tillhouse.models.staging import FACT_SALES, calendar
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.periods import read_lines_and_orders_between, read_orders_between
from tillhouse.sources.raw import Source, read_current_rows, open_source
from tillhouse.sources.schemas import (
    CUSTOMER_EXTRACTS,
    CUSTOMERS,
    EMPLOYEES,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    InputTable,
)
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


def _read_raw_table(
    spark: SparkSession, source: Source, table: InputTable
) -> DataFrame:
    return open_source(spark, source).read(table)


def _read_all_sales(spark: SparkSession, source: Source) -> DataFrame:
    return FACT_SALES.stage(_read_raw_table(spark, source, ORDERS))


def _read_current_sales(spark: SparkSession, source: Source) -> DataFrame:
    return FACT_SALES.stage(*read_current_rows(spark, source, ORDERS))


def _read_lines_and_orders(
    spark: SparkSession, source: Source, first: date, last: date
) -> tuple[DataFrame, DataFrame]:
    return read_lines_and_orders_between(open_source(spark, source), first, last)


def _load_stock_position(spark: SparkSession, source: Source, as_of: date) -> DataFrame:
    lines_and_orders = _read_lines_and_orders(
        spark, source, STOCK_POLICY.pace_start(as_of), as_of
    )
    return replenishment.compute_stock_position(
        *read_current_rows(spark, source, INVENTORY), *lines_and_orders, as_of
    )


def _load_customer_history(spark: SparkSession, source: Source) -> DataFrame:
    return CUSTOMER_HISTORY.replay(_read_raw_table(spark, source, CUSTOMER_EXTRACTS))


def _load_baskets(spark: SparkSession, source: Source) -> Baskets:
    return baskets.build_order_baskets(*read_current_rows(spark, source, ORDER_ITEMS))


# Star-schema slices


def sales_star_slice(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate orders and revenue by customer region, store country and quarter."""
    dimensions = read_current_rows(spark, source, CUSTOMERS, STORES)
    return slices.aggregate_sales_slice(
        _read_raw_table(spark, source, ORDERS), *dimensions, calendar(spark, as_of)
    )


def product_star_slice(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate units, net revenue and margin by product category, brand, customer region and year."""
    dimensions = read_current_rows(spark, source, ORDERS, PRODUCTS, CUSTOMERS)
    return slices.aggregate_product_slice(
        _read_raw_table(spark, source, ORDER_ITEMS), *dimensions, calendar(spark, as_of)
    )


def inventory_star_slice(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate total and out-of-stock readings by product category, store city and quarter."""
    dimensions = read_current_rows(spark, source, PRODUCTS, STORES)
    return slices.aggregate_inventory_slice(
        _read_raw_table(spark, source, INVENTORY), *dimensions, calendar(spark, as_of)
    )


# Customers


def customer_spend_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Score customers by lifetime spend decile, from 10 (highest) to 1 (lowest)."""
    return customers.compute_spend_scores(_read_all_sales(spark, source), buckets=10)


def rfm_cell_summary(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Summarize the size and revenue share of each RFM score combination for campaign planning."""
    segmentation = materialize(
        customers_segmentation(_read_all_sales(spark, source), as_of)
    )
    return customers.summarize_rfm_cells(customers_rfm(segmentation))


def churn_watchlist(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """List high-value customers who have not ordered for over 90 days, ranked by spend within their region."""
    return customers.churn_watchlist(
        _read_all_sales(spark, source),
        *read_current_rows(spark, source, CUSTOMERS),
        as_of
    )


def segment_migration(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute customer migration between value tiers in the year up to ``as_of``."""
    return customers.segment_migration(
        _read_all_sales(spark, source), add_months(as_of, -12), as_of
    )


def cohort_retention(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly retention and spend for each cohort, defined by month of first purchase."""
    return customers.cohort_retention(_read_current_sales(spark, source), as_of)


def monthly_customer_flows(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count each month's new, retained and returning buyers, and those who lapsed since the previous month."""
    return customers.compute_monthly_buyer_flows(
        _read_current_sales(spark, source), as_of
    )


def repeat_purchase_gaps(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute purchase intervals per repeat customer, flagging those inactive for longer than any past interval."""
    return customers.compute_purchase_intervals(
        _read_current_sales(spark, source), as_of
    )


def customer_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Build a profile of each customer's spend, preferred store and top category."""
    return customers.customer_profile(
        *read_current_rows(spark, source, CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS)
    )


def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts transitively linked by past or current email addresses, so each person is counted once."""
    return identity.resolve_identities(
        union_by_name(
            _read_raw_table(spark, source, table)
            for table in (CUSTOMERS, CUSTOMER_EXTRACTS)
        )
    )


# Customer history


def customer_as_of_order(spark: SparkSession, source: Source) -> DataFrame:
    """Join each order row to the customer version valid at order time (point-in-time join)."""
    return history.customer_as_of_order(
        _read_raw_table(spark, source, ORDERS), _load_customer_history(spark, source)
    )


def region_revenue_then_and_now(spark: SparkSession, source: Source) -> DataFrame:
    """Compare yearly revenue by the customer's region at order time and by their current region."""
    return history.region_revenue_then_and_now(
        *read_current_rows(spark, source, ORDERS), _load_customer_history(spark, source)
    )


def snapshot_run_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, changed, unchanged, missing and rejected customers for each customer extract."""
    return history.summarize_extract_runs(
        _read_raw_table(spark, source, CUSTOMER_EXTRACTS)
    )


# Sales and products


def monthly_sales_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly revenue per store, with month-over-month and year-over-year growth and a year-to-date total."""
    return sales.compute_monthly_growth(_read_all_sales(spark, source))


def daily_store_sales_rolling(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Build a gap-filled daily series per store, with rolling 7-day and 28-day revenue."""
    return sales.compute_rolling_store_sales(_read_current_sales(spark, source), as_of)


def daily_sales_anomalies(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Detect days when a store's revenue is far above or below its baseline for that weekday."""
    return sales.detect_sales_anomalies(_read_current_sales(spark, source), as_of)


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of orders, buyers and revenue over year, store, status and payment method."""
    return sales.sales_cube(_read_all_sales(spark, source))


def store_staff_productivity(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compare each store's trailing twelve-month revenue with its headcount and payroll."""
    stores, employees = read_current_rows(spark, source, STORES, EMPLOYEES)
    orders = read_orders_between(
        open_source(spark, source), month_window_start(as_of, 12), as_of
    )
    return sales.compute_staff_productivity(
        stores,
        employees,
        orders.withColumn("order_date", date_of("order_timestamp")),
        as_of,
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by net revenue and classify them as A (top 80% of revenue), B (next 15%) or C (the rest)."""
    return products.classify_products_abc(
        *read_current_rows(spark, source, ORDER_ITEMS)
    )


def category_revenue_bridge(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price and assortment effects."""
    lines_and_orders = _read_lines_and_orders(
        spark, source, month_window_start(as_of, 24), as_of
    )
    return products.compute_revenue_bridge(
        *lines_and_orders, *read_current_rows(spark, source, PRODUCTS), as_of
    )


def store_monthly_bestsellers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three best-selling products for each store, month and category."""
    return products.rank_bestsellers(
        *read_current_rows(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS)
    )


# Baskets


def basket_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find product pairs bought together in at least five orders, with confidence and lift, for cross-selling."""
    return baskets.find_product_pairs(_load_baskets(spark, source))


def frequent_product_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Find itemsets of two to four products bought together in at least ten orders, as bundle candidates."""
    return baskets.find_frequent_itemsets(_load_baskets(spark, source))


def product_families(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster co-purchased products into families for shelf layout and joint replenishment."""
    return baskets.product_families(_load_baskets(spark, source))


def product_copurchase_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Score products by PageRank on the co-purchase graph to identify those that must stay in stock."""
    return baskets.compute_copurchase_pagerank(_load_baskets(spark, source))


# Stock


def dead_stock_capital(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Find dead stock and the capital tied up in it to identify clearance candidates."""
    return replenishment.find_dead_stock(
        *read_current_rows(spark, source, INVENTORY, ORDER_ITEMS, ORDERS, PRODUCTS),
        as_of
    )


def reorder_list(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Compute reorder quantities that bring stock positions with under a week of supply back to thirty days."""
    return replenishment.reorder_list(
        _load_stock_position(spark, source, as_of),
        *read_current_rows(spark, source, PRODUCTS)
    )


def stock_transfer_plan(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Plan transfers of surplus stock to stores with a shortage of the same product."""
    return replenishment.plan_stock_transfers(
        _load_stock_position(spark, source, as_of)
    )


def month_end_stock_value(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute stock value at cost per store and category for the last twelve month ends."""
    return stock_history.compute_stock_value(
        *read_current_rows(spark, source, INVENTORY, PRODUCTS), month_ends(as_of, 12)
    )


def inventory_turnover(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute twelve-month inventory turnover and margin per store and category."""
    end_dates = month_ends(as_of, 12)
    readings, catalogue = read_current_rows(spark, source, INVENTORY, PRODUCTS)
    return stock_history.compute_inventory_turnover(
        readings,
        *_read_lines_and_orders(
            spark, source, end_dates[0].replace(day=1), end_dates[-1]
        ),
        catalogue,
        end_dates
    )


def inventory_health_history(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count products per store and stock status at each of the last twelve month ends."""
    end_dates = month_ends(as_of, 12)
    lines_and_orders = _read_lines_and_orders(
        spark, source, STOCK_POLICY.pace_start(end_dates[0]), end_dates[-1]
    )
    return stock_history.compute_stock_health_history(
        *read_current_rows(spark, source, INVENTORY), *lines_and_orders, end_dates
    )


def stockout_spells(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Find stockout periods and their durations for each product and store."""
    return stock_history.stockout_spells(
        *read_current_rows(spark, source, INVENTORY), as_of
    )


def stock_at_sale(spark: SparkSession, source: Source) -> DataFrame:
    """Join each order line to its store's last known stock level to expose sales inconsistent with the records."""
    return stock_history.stock_at_sale(
        *read_current_rows(spark, source, ORDER_ITEMS, ORDERS, INVENTORY)
    )


# Approximate aggregates


def approx_monthly_buyers(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a buyer sketch per store and month, then estimate all totals from the stored sketches."""
    table = (warehouse or Warehouse(spark)).table("buyer_sketches")
    table.replace(sketches.buyer_sketches(_read_all_sales(spark, source)))
    return sketches.rollup_buyer_sketches(table.read())


def approx_active_customers(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Estimate, for each day, the number of distinct customers who ordered in the trailing 90 days."""
    return sketches.estimate_active_customers(_read_all_sales(spark, source), as_of)


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of order value per store and year."""
    return sketches.estimate_order_value_quantiles(_read_all_sales(spark, source))


def approx_customers_rfm(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Assign RFM scores from quintile thresholds, which are stored for reuse. Equal values get equal scores."""
    complete_sales = _read_all_sales(spark, source).dropna(
        subset=["customer_id", "order_date", "total_order_amount"]
    )
    measures = materialize(
        customers_segmentation(complete_sales, as_of).drop(
            "last_order_date", "customer_segment"
        )
    )
    table = (warehouse or Warehouse(spark)).table("rfm_thresholds")
    table.replace(sketches.estimate_score_thresholds(measures, RFM_MEASURES))
    return sketches.with_threshold_scores(measures, table.read(), RFM_MEASURES)


def approx_heavy_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most frequent products (heavy hitters) in each load month's order lines."""
    return sketches.find_heavy_hitter_products(
        _read_raw_table(spark, source, ORDER_ITEMS)
    )


def approx_store_customer_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the customer overlap of each store pair to identify stores that compete for the same customers."""
    return sketches.estimate_store_overlap(_read_all_sales(spark, source))
