"""Test each exact report against hand-calculated results on small synthetic datasets.

The inputs cover edge cases: ties, nulls, duplicates, redelivered records, and the first and last day of each period.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import collect_sorted, write_tables
from tillhouse.catalogue import REPORTS
from tillhouse.sources.schemas import (
    CUSTOMER_EXTRACTS,
    CUSTOMERS,
    EMPLOYEES,
    INVENTORY,
    LOADED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
)

REDELIVERY_DATE = "2025-07-01"


def make_table_factory(table, columns, numbered=False, **defaults):
    """Return a factory that builds a table from tuples, which may omit trailing columns or append a load timestamp."""

    def make_table(*rows):
        records = (
            defaults | dict(zip([*columns.split(), LOADED_AT], row)) for row in rows
        )
        return {
            table: [
                ({table.key: row_id} if numbered else {}) | row
                for row_id, row in enumerate(records, start=1)
            ]
        }

    return make_table


orders = make_table_factory(
    ORDERS, "order_id customer_id store_id order_timestamp total_order_amount"
)
lines = make_table_factory(
    ORDER_ITEMS,
    "order_id product_id quantity unit_price discount_amount",
    True,
    discount_amount=0,
)
make_inventory = make_table_factory(
    INVENTORY, "product_id store_id inventory_date stock_level", numbered=True
)
products = make_table_factory(PRODUCTS, "product_id category cost is_active")
customers = make_table_factory(CUSTOMERS, "customer_id region email")
extracts = make_table_factory(
    CUSTOMER_EXTRACTS, "extracted_at customer_id region email"
)
stores = make_table_factory(STORES, "store_id country city")
make_employees = make_table_factory(EMPLOYEES, "employee_id store_id salary")


def make_purchases(*rows):
    """Build orders for store 1 from (customer ID, order date, amount) tuples."""
    return orders(
        *(
            (order_id, customer_id, 1, *rest)
            for order_id, (customer_id, *rest) in enumerate(rows)
        )
    )


def make_baskets(*basket_specs):
    """For each (count, product IDs) pair, build order lines for ``count`` orders with one unit per listed product."""
    baskets = [items for count, items in basket_specs for _ in range(count)]
    return lines(
        *(
            (order_id, product_id, 1)
            for order_id, items in enumerate(baskets)
            for product_id in items
        )
    )


@dataclass(frozen=True)
class ReportCase:
    """Input tables and the expected report rows after applying the ``where`` filter."""

    tables: dict
    expected: list[tuple]
    where: str = "true"


REGION_CHANGE_EXTRACTS = extracts(
    ("2024-01-01", 1, "N"),
    ("2024-06-01", 1, "N"),
    ("2025-01-01", 1, "S"),
    ("2025-01-01", 1, "S"),
)
REGION_CHANGE_ORDERS = make_purchases(
    (1, "2023-12-31", 1),
    (1, "2024-12-31 23:59", 2),
    (1, "2025-01-01", 4),
    (1, None, None),
    (2,),
)
# Orders 1 and 2 fall on the first and last day of the sales velocity window; 3 and 4 fall just outside it.
SALES_WINDOW_ORDERS = orders(
    (1, 1, 1, "2025-04-01"),
    (2, 1, 1, "2025-06-30 23:59"),
    (3, 1, 1, "2025-03-31"),
    (4, 1, 1, "2025-07-01"),
)

CASES = {
    "category_revenue_bridge": ReportCase(
        orders(
            (1, 1, 1, "2023-07-01"),
            (2, 1, 1, "2024-07-01"),
            (3, 1, 1, "2023-06-30"),
            (4, 1, 1, "2025-07-01"),
        )
        | products((1, "same price"), (2, "dearer"), (3, "dearer"))
        | lines(
            *(
                (1, 1, 1_000, "0.10", 5),
                (2, 1, 101_000, "0.10", 505),
                (3, 1, 9, 9),
                (4, 1, 9, 9),
            ),
            *(
                (1, 2, 10, 2),
                (2, 2, 15, 3),
                (2, 2, 9, None),
                (1, 3, 1, 7),
                (2, 9, 1, 4),
            ),
        ),
        [
            (None, 0, 0, 0, 4, 4),
            ("dearer", 27, 10, 15, -7, 45),
            ("same price", 95, 9_500, 0, 0, 9_595),
        ],
    ),
    "inventory_turnover": ReportCase(
        # Both stores hold 120 units and sell 10 a month, but the second has no inventory snapshot until the last month.
        orders(
            *(
                (key, 1, key % 2, date(2024, 7, 15) + timedelta(days=30 * (key // 2)))
                for key in range(24)
            )
        )
        | lines(*((key, 1, 10, 3) for key in range(24)))
        | make_inventory(
            *((1, 0, "2024-06-15", 120), (1, 1, "2025-06-15", 120)),
            *((2, 0, "2024-06-15", 9), (1, 2, "2025-01-01", -3)),
        )
        | products((1, "Tea", 2), (2, "Tea", None)),
        [
            (0, "Tea", 240, 240, 120, 1, 0.5),
            (1, "Tea", 20, 20, 10, 1, 0.5),
            (2, "Tea", 0, 0, 0, None, None),
        ],
    ),
    "double_counted_sales": ReportCase(
        orders(
            *[(1, 1, 1, "2025-01-31", 10)] * 2,
            (1, 1, 1, "2025-02-01", 8, REDELIVERY_DATE),
            (2, 1, 1, "2025-01-01", 5),
            (3,),
        ),
        [
            (None, 0, 0, 0, 0, None),
            ("2025-01-01", 25, 10, 10, 5, 4),
            ("2025-02-01", 8, 0, 0, 8, 0),
        ],
    ),
    "monthly_customer_flows": ReportCase(
        make_purchases(
            (1, "2025-03-31"),
            (1, "2025-04-01"),
            (1, "2025-06-30"),
            (2, "2025-04-09"),
            (3, "2025-07-01"),
            (4,),
        ),
        [
            ("2025-03-01", 1, 1, 0, 0, 0),
            ("2025-04-01", 2, 1, 1, 0, 0),
            ("2025-05-01", 0, 0, 0, 0, 2),
            ("2025-06-01", 1, 0, 0, 1, 0),
        ],
    ),
    "stock_transfer_plan": ReportCase(
        # Stores 1 and 2 each have a surplus of 5. Store 3 needs 7, stores 4 and 5 need 4; store 6 has no snapshot.
        make_inventory(
            *(
                (1, store, "2025-06-30", level)
                for store, level in enumerate([5, 5, -2, 0, 1], start=1)
            )
        )
        | orders(*((store, 1, store, "2025-04-01") for store in range(1, 7)))
        | lines((2, 1, -9), (3, 1, 19), (4, 1, 12), (5, 1, 13), (6, 1, 99)),
        [(1, 1, 3, 5), (1, 2, 3, 2), (1, 2, 4, 3)],
    ),
    "sales_cube": ReportCase(
        orders(
            *[(1, 1, 1, "2024-12-31", 5)] * 2,
            (1, 2, 1, "2025-01-01", 1, REDELIVERY_DATE),
            (2, None, None, "2025-01-01"),
        ),
        [
            (3, 2024, 1, None, None, 1, 1, 10),
            (3, 2025, None, None, None, 1, 0, 0),
            (3, 2025, 1, None, None, 1, 1, 1),
            (7, 2024, None, None, None, 1, 1, 10),
            (7, 2025, None, None, None, 2, 1, 1),
            (11, None, None, None, None, 1, 0, 0),
            (11, None, 1, None, None, 1, 2, 11),
            (12, None, None, None, None, 2, 2, 11),
            (15, None, None, None, None, 2, 2, 11),
        ],
        where="grouping_level IN (3, 7, 11, 12, 15)",
    ),
    "snapshot_run_summary": ReportCase(
        extracts(
            *(
                ("2024-01-01", *row)
                for row in [(1, "N"), (1, "N"), (2, "N"), (3, None), (None, "N")]
            ),
            *(("2024-02-01", *row) for row in [(1, "n"), (2, "N"), (2, "S"), (4, "N")]),
            *(("2024-03-01", *row) for row in [(2, "N"), (3, None), (4, None)]),
        ),
        [
            ("2024-01-01", 5, 1, 3, 0, 0, 0),
            ("2024-02-01", 4, 2, 1, 1, 0, 2),
            ("2024-03-01", 3, 0, 0, 1, 2, 1),
        ],
    ),
    "sales_star_slice": ReportCase(
        orders(
            *[(1, 1, 1, "2025-06-30", 5)] * 2,
            (2, 1, 9, "2025-07-01", 3),
            (3, None, 1, "2025-03-31"),
        )
        | customers((1, "N"), (1, "S", None, REDELIVERY_DATE))
        | stores((1, "FR"), (1, "FR")),
        [
            (None, "FR", 2025, 1, 1, None),
            ("S", None, None, None, 1, 3),
            ("S", "FR", 2025, 2, 1, 10),
        ],
    ),
    "product_star_slice": ReportCase(
        lines((1, 1, 2, 5, 1), (1, 1, 4, None), (9, 2, 1, 5))
        | orders(
            (1, 1, 1, "2024-12-31"), (1, 1, 1, "2025-01-01", None, REDELIVERY_DATE)
        )
        | products((1, "Tea", 3), (2, "Soap"))
        | customers((1, "N")),
        [
            ("Soap", None, None, None, 1, 1, 5, None),
            ("Tea", None, "N", 2025, 2, 6, 9, 3),
        ],
    ),
    "inventory_star_slice": ReportCase(
        make_inventory(
            *(
                (key, 1, "2025-06-30", level)
                for key, level in [(1, 9), (2, 0), (2, -3), (2, None)]
            ),
            (3, 2, "2025-07-01"),
        )
        | products((1, "Tea"), (2, "Tea"))
        | stores((1, "FR", "Lyon")),
        [(None, None, None, None, 1, 0, None), ("Tea", "Lyon", 2025, 2, 4, 2, 2)],
    ),
    "customer_spend_deciles": ReportCase(
        make_purchases(
            (2, None, 5), (1, None, 5), (None, None, 5), (3, None, None), (4, None, -1)
        ),
        [(None, 5, 8), (1, 5, 10), (2, 5, 9), (3, None, 6), (4, -1, 7)],
    ),
    "rfm_cell_summary": ReportCase(
        make_purchases(
            (1, "2025-01-01", 6), (2, "2025-02-01", 1), (2, "2024-01-01", 1), (3,)
        ),
        [(1, 1, 2, 1, 2, 0.25), (2, 2, 1, 1, 6, 0.75), (3, 3, 3, 1, 0, 0)],
    ),
    "churn_watchlist": ReportCase(
        make_purchases(
            *((key, "2025-03-31 23:59", 10_000) for key in (1, 2, 3)),
            *(
                (4, "2025-04-01", 20_000),
                (5, "2020-01-01", "9999.99"),
                (6, None, 20_000),
            ),
        )
        | customers((1, "N"), (2, "N")),
        [
            (key, None, None, region, 10_000, 91, rank)
            for key, region, rank in [(1, "N", 1), (2, "N", 2), (3, None, 1)]
        ],
    ),
    "segment_migration": ReportCase(
        make_purchases(
            *(
                (1, "2024-06-30 23:59", 2_500),
                (1, "2025-06-30", 7_500),
                (2, "2024-07-01", "9999.50"),
            ),
            *((3, "2020-01-01", None), (3, "2025-01-01", 1), (4, "2025-07-01", 1)),
        ),
        [
            ("Medium-Value", "High-Value", 1, 7_500),
            ("New", "Unknown", 1, 9999.5),
            ("Unknown", "Low-Value", 1, 1),
        ],
    ),
    "cohort_retention": ReportCase(
        make_purchases(
            (1, "2024-12-31", 3),
            (2, "2024-12-01", 4),
            (1, "2025-02-01"),
            (1, "2025-02-02"),
            (2, "2025-07-01", 9),
        ),
        [("2024-12-01", 0, 2, 2, 1, 7), ("2024-12-01", 2, 2, 1, 0.5, 0)],
    ),
    "repeat_purchase_gaps": ReportCase(
        make_purchases(
            *((1, f"2025-06-{day:02}") for day in (1, 2, 2, 4, 9, 19)),
            *(
                (2, "2025-06-10"),
                (2, "2025-06-20"),
                (3, "2025-06-01"),
                (3, "2025-07-01"),
            ),
        ),
        [(1, 5, 4.5, 3.5, 10, 11, True), (2, 2, 10, 10, 10, 10, False)],
    ),
    "customer_profile": ReportCase(
        customers((1, "N"), (2, None))
        | orders((1, 1, 8, None, 3), (2, 1, 7, None, 4), (3, 1), (4, 1), (5, 9, 1))
        | lines((1, 1, 2), (2, 2, 2), (2, 3, -9), (3, 4, 50))
        | products((1, "apple"), (2, "Zest"), (3, "Refunded")),
        [(1, "N", 4, 7, 7, 3, "Zest"), (2, None, 0, 0, None, 0, None)],
    ),
    "customer_identity_clusters": ReportCase(
        customers(
            (3, None, " A@x "), (2, None, "b@x"), (4, None, "n/a"), (5, None, "n/a")
        )
        | extracts(
            ("2024-01-01", 2, None, "a@x"),
            ("2024-01-01", 1, None, "B@X"),
            ("2024-01-01", None, None, "a@x"),
        ),
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    ),
    "customer_as_of_order": ReportCase(
        REGION_CHANGE_EXTRACTS | REGION_CHANGE_ORDERS,
        [
            (0, 1, "2023-12-31", 1, None, None, None, None),
            (1, 1, "2024-12-31 23:59:00", 2, None, None, "N", "2024-01-01"),
            (2, 1, "2025-01-01", 4, None, None, "S", "2025-01-01"),
            (3, 1, *[None] * 6),
            (4, 2, *[None] * 6),
        ],
    ),
    "region_revenue_then_and_now": ReportCase(
        REGION_CHANGE_EXTRACTS | REGION_CHANGE_ORDERS,
        [
            *((None, None, None, 1, 0), (None, None, "S", 1, 0)),
            *((2023, None, "S", 1, 1), (2024, "N", "S", 1, 2), (2025, "S", "S", 1, 4)),
        ],
    ),
    "monthly_sales_growth": ReportCase(
        make_purchases(
            (1, "2024-01-31", 4),
            (1, "2024-12-01", 8),
            (1, "2025-01-01", 10),
            (1, "2025-03-01"),
            (1, "2025-04-01", 1),
        ),
        [
            *(
                (1, 2024, 1, 4, None, None, 4),
                (1, 2024, 12, 8, None, None, 12),
                (1, 2025, 1, 10, 0.25, 1.5, 10),
            ),
            *((1, 2025, 3, 0, None, None, 10), (1, 2025, 4, 1, None, None, 11)),
        ],
    ),
    "daily_store_sales_rolling": ReportCase(
        make_purchases(
            (1, "2020-07-01", 100),
            (1, "2025-06-02", 1),
            (1, "2025-06-23", 2),
            (1, "2025-06-30"),
            (1, "2025-07-01", 9),
        ),
        [
            (1, "2020-07-02", 0, 0, 0, 0),
            (1, "2025-06-29", 0, 0, 2, 3),
            (1, "2025-06-30", 1, 0, 0, 2),
        ],
        where="sales_date NOT BETWEEN '2020-07-03' AND '2025-06-28'",
    ),
    "daily_sales_anomalies": ReportCase(
        # After four Mondays at 10 the eight-week median is 5, so 10 is not above twice the median; then it rises to 10.
        make_purchases(
            *(
                (1, date(2025, 5, 12) + timedelta(weeks=week), amount)
                for week, amount in enumerate([10] * 5 + [21, 5])
            )
        ),
        [(1, "2025-06-16", 21, 10, "high"), (1, "2025-06-30", 0, 10, "low")],
    ),
    "store_staff_productivity": ReportCase(
        stores((1,), (2,))
        | make_employees(
            (1, 2, 50), (1, 1, 70, REDELIVERY_DATE), (2, 1, None), (3, 9, 1)
        )
        | make_purchases(
            (1, "2024-06-30", 100),
            (1, "2024-07-01", 1),
            (1, "2025-06-30 23:59", 2),
            (1, "2025-07-01", 100),
        ),
        [(1, None, 2, 70, 2, 3, 1.5), (2, None, 0, 0, 0, 0, None)],
    ),
    "product_abc_classes": ReportCase(
        lines(
            (1, 2, 1, 40),
            (None, 1, 1, 40),
            (1, 3, 2, 10, 5),
            (1, 4, 1, 5),
            (1, 5, -1, 5),
            (1, None, 1, 5),
        ),
        [
            (1, 40, 1, 0.4, "A"),
            (2, 40, 2, 0.8, "A"),
            (3, 15, 3, 0.95, "B"),
            (4, 5, 4, 1, "C"),
        ],
    ),
    "store_monthly_bestsellers": ReportCase(
        orders((1, 1, 1, "2025-01-31"), (2, 1, None, "2025-01-31"))
        | lines(
            (1, 4, 9),
            (1, 3, 2),
            (1, 2, 2),
            (1, 1, 2),
            (1, 5, 1),
            (1, 6, 3),
            (1, 6, -3),
            (1, 7, 9),
            (2, 3, 9),
        )
        | products(*((key, "Tea") for key in (1, 2, 3, 4)), (5, None), (6, None)),
        [
            (1, "2025-01-01", *row)
            for row in [
                (None, 1, 5, 1),
                ("Tea", 1, 4, 9),
                ("Tea", 2, 1, 2),
                ("Tea", 3, 2, 2),
            ]
        ],
    ),
    "basket_pairs": ReportCase(
        make_baskets((5, [1, 2, 2]), (4, [1, 3]), (1, [1, None]), (10, [4])),
        [(1, 2, 5, 0.5, 1, 2)],
    ),
    "frequent_product_sets": ReportCase(
        make_baskets((9, [1, 2, 3, 4]), (1, [3, 2, 1, 1]), (1, [1, 2])),
        [
            (1, 2, None, None, 2, 11),
            (1, 2, 3, None, 3, 10),
            (1, 3, None, None, 2, 10),
            (2, 3, None, None, 2, 10),
        ],
    ),
    "product_families": ReportCase(
        # Products 4 and 5 co-occur in exactly 5% of their baskets; 6 and 7 fall just below that.
        make_baskets(
            (5, [1, 2]),
            (5, [2, 3]),
            (4, [1, 3]),
            (5, [4, 5]),
            (95, [4]),
            (5, [6, 7]),
            (96, [6]),
        ),
        [
            (1, 1, 3, 1),
            (2, 1, 3, 2),
            (3, 1, 3, 1),
            (4, 4, 2, 1),
            (5, 4, 2, 1),
            (6, 6, 1, 0),
            (7, 7, 1, 0),
        ],
    ),
    "dead_stock_capital": ReportCase(
        make_inventory(
            *((key, 1, "2025-06-30", 4) for key in (1, 2, 3)),
            (4, 1, "2025-06-30", 0),
            (1, 1, "2025-07-01", 0),
        )
        | SALES_WINDOW_ORDERS
        | lines((3, 1, 1), (4, 1, 1), (1, 2, 2), (2, 2, -2), (1, 3, 1))
        | products((1, "Tea", "2.50")),
        [(1, 1, 4, 10, "2025-03-31"), (2, 1, 4, None, "2025-04-01")],
    ),
    "reorder_list": ReportCase(
        # Product 3 has 6.95 days of supply, which rounds up enough to avoid a reorder. Product 4 is discontinued.
        make_inventory(
            *(
                (key, 1, "2025-06-30", level)
                for key, level in [(1, 99), (1, 1), (2, -1), (3, 139), (4, 0)]
            )
        )
        | SALES_WINDOW_ORDERS
        | lines(
            (1, 1, 10),
            (2, 1, 10),
            (3, 1, 500),
            (4, 1, 500),
            (1, 2, 3),
            (1, 3, 1_800),
            (1, 4, 9),
        )
        | products((1, "Tea", 2), (4, "Tea", 2, False)),
        [(1, 1, 1, 20, 4.5, 6, 12), (2, 1, -1, 3, -30, 2, None)],
    ),
    "month_end_stock_value": ReportCase(
        make_inventory(
            *(
                (1, 1, "2025-04-30 23:59", 3),
                (1, 1, "2025-05-05", None),
                (1, 1, "2025-06-01", -2),
            ),
            *(
                (2, 1, "2025-06-30", 9),
                (2, 1, "2025-06-30", 5),
                (2, 1, "2025-07-01", 1),
            ),
        )
        | products((1, "Tea", 2)),
        [
            *(
                ("2025-04-30", 1, "Tea", 1, 3, 6, 0),
                ("2025-05-31", 1, "Tea", 1, 3, 6, 0),
            ),
            *(
                ("2025-06-30", 1, None, 1, 5, 0, 5),
                ("2025-06-30", 1, "Tea", 1, 0, 0, 0),
            ),
        ],
    ),
    "inventory_health_history": ReportCase(
        make_inventory(
            *(
                (key, 1, "2025-05-31", level)
                for key, level in enumerate([6, 7, 30, None, 7], start=1)
            )
        )
        | SALES_WINDOW_ORDERS
        | lines(*((1, key, 90) for key in (1, 2, 3, 4)), (3, 5, 90)),
        [
            ("2025-05-31", 1, "Healthy", 2),
            *(
                ("2025-05-31", 1, status, 1)
                for status in ("No Recent Sales", "Overstocked", "Stockout Risk")
            ),
            *(
                ("2025-06-30", 1, status, 1)
                for status in (
                    "Dead Stock",
                    "Healthy",
                    "No Recent Sales",
                    "Overstocked",
                )
            ),
            ("2025-06-30", 1, "Stockout Risk", 1),
        ],
    ),
    "stockout_spells": ReportCase(
        make_inventory(
            *(
                (1, 1, f"2025-06-{day}", level)
                for day, level in [(10, 0), (11, None), (12, -1), (15, 4), (15, 0)]
            ),
            (1, 1, "2025-07-01", 9),
        ),
        [
            (1, 1, 1, "2025-06-10", "2025-06-15", 2, 5),
            (5, 1, 1, "2025-06-15", None, 1, 15),
        ],
    ),
    "stock_at_sale": ReportCase(
        make_inventory(
            (1, 1, "2025-04-01", 9), (1, 1, "2025-04-01", 2), (1, 1, "2025-04-02", -5)
        )
        | SALES_WINDOW_ORDERS
        | lines((1, 1, 2), (1, 1, 3), (3, 1, 1), (4, 1, -1), (9, 1, 1)),
        [
            (1, 1, 1, "2025-04-01", 2, 2, "2025-04-01", False),
            (2, 1, 1, "2025-04-01", 3, 2, "2025-04-01", True),
            (3, 1, 1, "2025-03-31", 1, None, None, None),
            (4, 1, 1, "2025-07-01", -1, -5, "2025-04-02", False),
            (5, 1, None, None, 1, None, None, None),
        ],
    ),
    "negative_orders": ReportCase(
        make_purchases((1, None, "-0.01"), (1, None, 0), (1,)), [(0, -0.01)]
    ),
    "row_count_audit": ReportCase(
        orders((1,), (1,), (1, 1, 1, None, 2, REDELIVERY_DATE), (2,)),
        [("orders_raw", 4, 2, 1, 1, REDELIVERY_DATE), ("stores_raw", 0, 0, 0, 0, None)],
        where="table_name IN ('orders_raw', 'stores_raw')",
    ),
    "orphan_key_audit": ReportCase(
        orders((1, 1), (2, 7, 1), (2, 7, 1), (3, None, 1))
        | customers((1,), (1,))
        | stores((1,)),
        [
            ("orders_raw", "customer_id", 4, 1, 2, 1),
            ("orders_raw", "store_id", 4, 1, 0, 0),
        ],
        where="row_count > 0",
    ),
    "order_amount_mismatches": ReportCase(
        make_purchases(*((1, None, amount) for amount in (5, "5.01", 5, None, 5)))
        | lines(
            (0, 1, 2, 3, 1),
            (2, 1, None, 5),
            *((order, 1, 1, 5) for order in (1, 2, 3, 9, None)),
        ),
        [
            *(
                (1, "amount_differs", 5.01, 5, 0.01),
                (2, "incomplete", 5, 5, 0),
                (3, "incomplete", None, 5, None),
            ),
            *((4, "no_lines", 5, None, None), (9, "no_header", None, 5, None)),
        ],
    ),
    "raw_column_profile": ReportCase(
        customers(*enumerate(["é🙂x", "N", "N", "n", "", "  ", None])),
        [
            ("customers_raw", "customer_id", 7, 0, 7, 1, None, None),
            ("customers_raw", "email", 7, 7, 0, 0, 0, None),
            ("customers_raw", "region", 7, 1, 5, 2, 2, 3),
        ],
        where="row_count > 0 AND column_name IN ('customer_id', 'email', 'region')",
    ),
    "discount_elasticity": ReportCase(
        # Halving the price quadruples the quantity sold.
        lines(
            (1, 1, 2, 1),
            (1, 1, 8, 1, 4),
            (1, 1, 3, 1, 3),
            (1, 1, -1, 1),
            (1, 2, 1, 1),
            (1, 2, 5, 1),
        )
        | products((1, "Tea"), (2, None)),
        [(None, 2, None, None), ("Tea", 2, -2, math.log(2))],
    ),
}


def plain(value):
    """Normalize decimals and floats to rounded floats, and dates and timestamps to strings with no midnight suffix."""
    if isinstance(value, date):
        return str(value).removesuffix(" 00:00:00")
    return round(float(value), 9) if isinstance(value, Decimal | float) else value


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future for each selected report's rows. They run concurrently as they mostly wait on tiny Spark jobs."""

    def run_report(name, data_dir):
        return collect_sorted(
            REPORTS[name](spark, write_tables(data_dir, CASES[name].tables)).where(
                CASES[name].where
            )
        )

    tests = [
        item
        for item in request.session.items
        if item.function is test_report_gives_the_rows_worked_out_by_hand
    ]
    with ThreadPoolExecutor(4) as pool:
        report_names = (test.callspec.params["name"] for test in tests)
        return {
            name: pool.submit(run_report, name, tmp_path_factory.mktemp(name))
            for name in report_names
        }


@pytest.mark.parametrize("name", CASES)
def test_report_gives_the_rows_worked_out_by_hand(results, name):
    expected = [tuple(map(plain, row)) for row in CASES[name].expected]
    actual = [tuple(map(plain, row)) for row in results[name].result()]
    assert actual == expected
