"""Tests that the lost-sales estimate recovers known losses injected into synthetic data."""

from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import get_sample_data_dir, run_duckdb_query, write_tables
from tillhouse.defaults import AS_OF
from tillhouse.learning.queries import stockout_lost_sales
from tillhouse.sources.schemas import INVENTORY, ORDER_ITEMS, ORDERS, PRODUCTS

OPENING = date(2025, 1, 1)
SOLD_OUT = date(2025, 3, 10)
RESTOCKED = date(2025, 3, 20)
CATEGORIES = {1: "Tea", 2: "Tea", 3: "Soap", 4: "Soap"}


def units_sold(store, product, day):
    """Return the daily units sold for a store and product, with demand doubled in March.

    Store 1 runs out of one tea and one soap. Only the soap demand shifts to a substitute product.
    """
    baseline = (1000 if store == 2 else 1) * (2 if day.month == 3 else 1)
    if store == 1 and SOLD_OUT <= day < RESTOCKED:
        return {1: 0, 2: baseline, 3: 0, 4: 2 * baseline}[product]
    return baseline


def build_stockout_tables():
    days = [
        OPENING + timedelta(days=offset) for offset in range((AS_OF - OPENING).days + 1)
    ]
    orders = list(enumerate((store, day) for store in (1, 2) for day in days))
    lines = [
        {
            "order_id": order,
            "product_id": product,
            "quantity": units_sold(store, product, day),
        }
        for order, (store, day) in orders
        for product in CATEGORIES
    ]
    readings = [
        {
            "product_id": product,
            "store_id": 1,
            "inventory_date": day,
            "stock_level": level,
        }
        for product in (1, 3)
        for day, level in ((OPENING, 50), (SOLD_OUT, 0), (RESTOCKED, 50))
    ]
    pricing = {"unit_price": 5, "discount_amount": 0}
    return {
        PRODUCTS: [
            {"product_id": product, "category": category}
            for product, category in CATEGORIES.items()
        ],
        ORDERS: [
            {"order_id": order, "store_id": store, "order_timestamp": day}
            for order, (store, day) in orders
        ],
        ORDER_ITEMS: [
            line | pricing | {"order_item_id": item_id}
            for item_id, line in enumerate(lines)
        ],
        INVENTORY: [
            reading | {"inventory_event_id": event_id}
            for event_id, reading in enumerate(readings)
        ],
    }


def test_lost_sales_account_for_seasonality_and_substitution(spark, tmp_path):
    (result,) = stockout_lost_sales(
        spark, write_tables(tmp_path, build_stockout_tables())
    ).collect()
    assert (
        result.store_id,
        result.spells,
        result.days_out,
        result.sold_anyway_units,
    ) == (1, 2, 20, 0)
    estimates = (
        result.expected_units,
        result.substituted_units,
        result.lost_units,
        result.lost_revenue,
    )
    assert estimates == pytest.approx((40, 20, 20, 100), rel=0.01)


@pytest.mark.parametrize("tables", ["sample", "hostile", "empty"])
def test_every_store_with_a_stockout_gets_a_consistent_estimate(
    spark, hostile_folder, empty_folder, tables
):
    data_dir = {
        "sample": get_sample_data_dir("sf0.001"),
        "hostile": hostile_folder,
        "empty": empty_folder,
    }[tables]
    query = """
        FROM result FULL JOIN (
            SELECT store_id, count(*) AS empty_readings FROM inventory
            WHERE stock_level <= 0 AND product_id IS NOT NULL AND store_id IS NOT NULL
                AND inventory_date::DATE <= '2025-06-30'
            GROUP BY ALL
        ) USING (store_id)
    """
    result = run_duckdb_query(
        data_dir, query, stockout_lost_sales(spark, data_dir)
    ).astype(float)
    assert (result >= 0).all(axis=None)
    assert result.spells.between(1, result.empty_readings).all()
    assert (
        result.substituted_units + result.lost_units <= result.expected_units + 0.02
    ).all()


def test_counts_stockout_periods_from_years_ago(spark, tmp_path):
    inventory_key = {"product_id": 1, "store_id": 1}
    readings = [
        inventory_key
        | {"inventory_event_id": 1, "inventory_date": "2018-07-01", "stock_level": 0},
        inventory_key
        | {"inventory_event_id": 2, "inventory_date": "2019-01-01", "stock_level": 5},
    ]
    (result,) = stockout_lost_sales(
        spark, write_tables(tmp_path, {INVENTORY: readings})
    ).collect()
    assert (result.spells, result.days_out) == (1, 184)


def simulate_noisy_demand(unmet_rate, substitution_rate):
    """Simulate two years of noisy, seasonal demand in 12 stores; return the tables and true lost and substituted units.

    During a stockout, a fraction ``unmet_rate`` of the demand goes unmet. Of that, a fraction ``substitution_rate``
    shifts to the first product in the category, which is always in stock.
    """
    rng = np.random.default_rng(7)
    shape = (12, 730, 15)
    days = [AS_OF - timedelta(days=offset) for offset in reversed(range(shape[1]))]
    sales = rng.poisson(
        np.broadcast_to(1 + 0.5 * np.sin(np.arange(shape[1]) / 58)[:, None], shape)
    )
    readings, lost, substituted = [], 0, 0
    for store, product in np.ndindex(shape[0], shape[2]):
        levels = [(0, 9)]
        if product % 5:
            start = rng.integers(60, 650)
            levels += [(start, 0), (start + 45, 9)]
            unmet_demand = rng.binomial(
                sales[store, start : start + 45, product], unmet_rate
            )
            substitutions = rng.binomial(unmet_demand, substitution_rate)
            sales[store, start : start + 45, product] -= unmet_demand
            sales[store, start : start + 45, product - product % 5] += substitutions
            lost = lost + (unmet_demand - substitutions).sum()
            substituted = substituted + substitutions.sum()
        inventory_key = {"store_id": store, "product_id": product}
        readings += [
            inventory_key | {"inventory_date": days[day], "stock_level": level}
            for day, level in levels
        ]
    orders = enumerate(np.ndindex(shape[:2]))
    lines = [
        {
            "order_item_id": index,
            "order_id": index // shape[2],
            "product_id": index % shape[2],
            "quantity": units,
        }
        for index, units in enumerate(sales.ravel().tolist())
        if units
    ]
    tables = {
        PRODUCTS: [
            {"product_id": product, "category": str(product // 5)}
            for product in range(shape[2])
        ],
        ORDERS: [
            {"order_id": key, "store_id": store, "order_timestamp": days[day]}
            for key, (store, day) in orders
        ],
        ORDER_ITEMS: lines,
        INVENTORY: [
            reading | {"inventory_event_id": event_id}
            for event_id, reading in enumerate(readings)
        ],
    }
    return tables, lost, substituted


@pytest.mark.parametrize(("unserved", "switching"), [(0, 0), (0.8, 0), (0.8, 0.5)])
def test_noise_neither_creates_nor_masks_lost_sales(
    spark, tmp_path, unserved, switching
):
    tables, lost, substituted = simulate_noisy_demand(unserved, switching)
    totals = stockout_lost_sales(spark, write_tables(tmp_path, tables)).toPandas().sum()
    tolerance = totals.expected_units * (0.1 if unserved else 0.005)
    assert (totals.lost_units, totals.substituted_units) == pytest.approx(
        (lost, substituted), abs=tolerance
    )
