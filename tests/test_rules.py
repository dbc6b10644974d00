"""Boundary tests for the business rules and marts, with hand-computed expected values."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, expr

from tests.support import create_df, raw, collect_sorted
from tillhouse.functions.dates import (
    add_months,
    month_ends,
    quarter_partition_sql,
    quarter_partitions_from,
)
from tillhouse.functions.rules import STOCK_POLICY, VALUE_TIERS
from tillhouse.models.customers import customer_sales, customers_rfm
from tillhouse.models.inventory import latest_stock, recent_orders, sales_velocity
from tillhouse.models.sales import monthly_sales, order_totals, product_sales
from tillhouse.models.staging import FACT_SALES, calendar
from tillhouse.quality.data_tests import reconcile_customer_count, reconcile_sales_total
from tillhouse.sources.schemas import (
    CUSTOMERS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)

AS_OF = date(2025, 6, 30)


def test_value_tiers(spark):
    cases = [
        (None, "Unknown"),
        ("-50.00", "Low-Value"),
        ("2499.99", "Low-Value"),
        ("2500.00", "Medium-Value"),
        ("9999.00", "Medium-Value"),
        ("9999.01", "Unknown"),
        ("9999.99", "Unknown"),
        ("10000.00", "High-Value"),
    ]
    df = create_df(spark, "spend decimal(38,2), segment string", cases)
    assert collect_sorted(
        df.withColumn("segment", VALUE_TIERS.segment(col("spend")))
    ) == collect_sorted(df)


def test_stock_status_uses_rounded_days_of_supply(spark):
    cases = [
        (0, 0, None, "Dead Stock"),
        (None, 90, None, "No Recent Sales"),
        (0, 90, "0.0", "Stockout Risk"),
        (-1, 8, "-11.3", "Stockout Risk"),
        (69, 900, "6.9", "Stockout Risk"),
        (139, 1800, "7.0", "Healthy"),
        (1, 8, "11.3", "Healthy"),
        (299, 900, "29.9", "Healthy"),
        (599, 1800, "30.0", "Overstocked"),
    ]
    df = create_df(
        spark, "stock int, units long, supply decimal(38,1), status string", cases
    )
    supply_days = STOCK_POLICY.days_of_supply(col("stock"), col("units"))
    assert collect_sorted(
        df.select(
            "stock",
            "units",
            supply_days,
            STOCK_POLICY.status(col("units"), supply_days),
        )
    ) == collect_sorted(df)


def test_duplicate_order_is_counted_once_but_summed_twice(spark):
    order = {
        "order_id": 1,
        "customer_id": 5,
        "order_timestamp": "2025-03-04",
        "total_order_amount": "10.00",
    }
    sales = FACT_SALES.stage(raw(spark, ORDERS, order, order))
    assert collect_sorted(customer_sales(sales)) == [(5, 1, 20, date(2025, 3, 4))]
    assert collect_sorted(monthly_sales(sales)) == [(2025, 3, 20, 1, 20)]


def test_rfm_floors_mean_score_in_both_scoring_directions(spark):
    customers = [
        (1, 0, 9, 80),
        (2, 1, 8, 90),
        (3, 2, 7, 70),
        (4, 3, 6, 50),
        (5, 4, 5, 60),
    ]
    df = create_df(
        spark,
        "customer_id long, days_since_last_order long, total_orders long, total_spend long",
        customers,
    )
    assert collect_sorted(customers_rfm(df))[-1][4:] == (5, 5, 4, 4)
    assert collect_sorted(customers_rfm(df, best_high=True))[0][4:] == (5, 5, 4, 4)


def test_product_amount_sums_unit_prices_while_order_totals_are_net(spark):
    line = {
        "order_item_id": 1,
        "order_id": 2,
        "product_id": 3,
        "quantity": 3,
        "unit_price": 10,
        "discount_amount": 5,
    }
    lines = raw(spark, ORDER_ITEMS, line)
    assert collect_sorted(
        product_sales(raw(spark, PRODUCTS, {"product_id": 3}), lines)
    ) == [(3, None, 3, 10)]
    assert collect_sorted(order_totals(lines)) == [(2, 1, 25)]


def test_latest_stock_uses_latest_timestamp_regardless_of_event_id(spark):
    readings = raw(
        spark,
        INVENTORY,
        {
            "inventory_event_id": 2,
            "inventory_date": "2025-01-01 09:00",
            "stock_level": 5,
        },
        {
            "inventory_event_id": 1,
            "inventory_date": "2025-01-01 17:00",
            "stock_level": 8,
        },
        {"inventory_event_id": 3, "stock_level": 99},
    )
    assert collect_sorted(latest_stock(readings), "current_stock") == [(8,)]


def test_sales_velocity_has_90_day_lookback_and_no_upper_bound(spark):
    days = ["2025-03-31 23:59", "2025-04-01", "2025-07-01"]
    orders = raw(
        spark,
        ORDERS,
        *(
            {"order_id": order_id, "order_timestamp": day}
            for order_id, day in enumerate(days)
        )
    )
    lines = raw(
        spark,
        ORDER_ITEMS,
        *({"order_id": order_id, "quantity": 10**order_id} for order_id in range(4))
    )
    velocity = sales_velocity(lines, recent_orders(FACT_SALES.stage(orders), AS_OF))
    assert collect_sorted(velocity) == [(None, None, 110, Decimal("1.222222"))]


def test_calendar_ends_on_as_of_date(spark):
    assert collect_sorted(calendar(spark, date(2024, 3, 1), days=2)) == [
        (date(2024, 2, 29), 2024, 1, 2, 29, "Thursday"),
        (date(2024, 3, 1), 2024, 1, 3, 1, "Friday"),
    ]


def test_month_arithmetic():
    assert add_months(date(2024, 2, 29), -12) == date(2023, 2, 28)
    assert month_ends(date(2024, 3, 30), 3) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    assert month_ends(AS_OF, 1) == [AS_OF]


def test_quarter_partitions_cover_all_dates_from_start_date(spark):
    days = ["2024-12-31", "2025-03-31", "2025-04-01", "2099-12-31", "9999-12-31"]
    df = create_df(spark, "day date", [(day,) for day in days]).withColumn(
        "part", expr(quarter_partition_sql("day"))
    )
    actual = [
        str(day)
        for day, part in collect_sorted(df)
        if str(part) in quarter_partitions_from(date(2025, 3, 31))
    ]
    assert actual == days[1:]


def test_revenue_reconciliation_flags_one_cent_drift_and_strict_mode_flags_empty_fact_table(
    spark,
):
    orders = raw(spark, ORDERS, {"order_id": 1, "total_order_amount": "10.00"})
    drifted_orders = raw(spark, ORDERS, {"order_id": 1, "total_order_amount": "10.01"})
    assert collect_sorted(reconcile_sales_total(orders, orders).offenders) == []
    assert collect_sorted(reconcile_sales_total(drifted_orders, orders).offenders) == [
        (Decimal("10.01"), 10)
    ]
    assert (
        collect_sorted(reconcile_sales_total(orders.limit(0), orders).offenders) == []
    )
    assert collect_sorted(
        reconcile_sales_total(orders.limit(0), orders, strict=True).offenders
    ) == [(None, 10)]


def test_customer_reconciliation_flags_missing_rows_and_strict_mode_flags_duplicates(
    spark,
):
    customers = raw(spark, CUSTOMERS, {"customer_id": 1}, {"customer_id": 2})
    duplicated_customers = customers.union(customers)
    assert collect_sorted(
        reconcile_customer_count(customers.limit(1), customers).offenders
    ) == [(1, 2)]
    assert (
        collect_sorted(
            reconcile_customer_count(duplicated_customers, customers).offenders
        )
        == []
    )
    assert collect_sorted(
        reconcile_customer_count(duplicated_customers, customers, strict=True).offenders
    ) == [(2, 2)]
