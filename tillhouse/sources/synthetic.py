"""Generate deterministic synthetic raw tables at any scale for demos and load tests."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, lit, pmod, timestamp_add, xxhash64

from tillhouse.functions.dates import wall_clock
from tillhouse.models.sales import reprice_orders_from_lines
from tillhouse.sources.schemas import (
    CUSTOMERS,
    EMPLOYEES,
    INVENTORY,
    LOADED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    InputTable,
)

# Maps each table to its row count at scale 1 and its simulated source system.
TABLE_SIZES_AND_SOURCE_SYSTEMS = {
    CUSTOMERS: (100_000, "CRM_SYSTEM"),
    PRODUCTS: (500, "ERP_SYSTEM"),
    STORES: (100, "STORE_SYSTEM"),
    EMPLOYEES: (10_000, "HR_SYSTEM"),
    ORDERS: (300_000, "ECOMMERCE_PLATFORM"),
    ORDER_ITEMS: (1_000_000, "ECOMMERCE_PLATFORM"),
    INVENTORY: (500_000, "WAREHOUSE_SYSTEM"),
}

# Categorical column values, assigned round-robin.
COUNTRY = "USA"
REGIONS = ("North", "South", "East", "West")
CATEGORIES = ("Electronics", "Clothing", "Home & Kitchen", "Sports")
BRANDS = ("Nike", "Apple", "Samsung", "Adidas", "Generic")
STORE_CITIES = ("New York", "Los Angeles", "Chicago", "Houston")
DEPARTMENTS = ("HR", "Sales", "Operations", "Finance")
EMPLOYMENT_TYPES = ("Full-time", "Part-time")
ORDER_STATUSES = ("Completed", "Pending", "Cancelled", "Shipped", "Delivered")
PAYMENT_METHODS = ("Credit Card", "Cash", "Apple Pay", "PayPal")
SHIPPING_CITIES = ("New York", "Chicago", "Houston", "Los Angeles")
STOCK_MOVEMENTS = ("IN", "OUT", "ADJUSTMENT")


@dataclass(frozen=True)
class SyntheticChain:
    """Generate retail chain data with load time ``loaded_at``. ``scale`` multiplies every row count and ID range.

    Each random value is a hash of the seed, a per-column salt and the row ID. Unlike ``rand``, this is deterministic
    regardless of partitioning and task retries.
    """

    spark: SparkSession
    loaded_at: datetime
    scale: float = 1.0
    seed: int = 0

    def size(self, table: InputTable) -> int:
        """Return the table's row count. IDs range from 1 to this count."""
        return max(1, round(TABLE_SIZES_AND_SOURCE_SYSTEMS[table][0] * self.scale))

    def tables(self) -> dict[InputTable, DataFrame]:
        """Generate all seven raw tables."""
        return {
            CUSTOMERS: self.customers(),
            PRODUCTS: self.products(),
            STORES: self.stores(),
            EMPLOYEES: self.employees(),
            ORDERS: self.orders(),
            ORDER_ITEMS: self.order_items(),
            INVENTORY: self.inventory(),
        }

    def write(self, folder: str) -> None:
        """Write the tables to a source directory as Parquet. Fails if a table already exists."""
        for table, df in self.tables().items():
            df.write.parquet(f"{folder}/{table.name}.parquet")

    def customers(self) -> DataFrame:
        """Generate customers who signed up in the last ten years."""
        return self._table(
            CUSTOMERS,
            customer_name=_format_row_id("Customer_"),
            email=_format_row_id("customer_", "@example.com"),
            region=_round_robin(REGIONS),
            signup_date=self._within_days("signup_date", 3650),
        )

    def products(self) -> DataFrame:
        """Generate active products priced from 5 to 505, with a cost of 45% to 70% of the price."""
        price = self._amount("price", 5, 505)
        return self._table(
            PRODUCTS,
            product_name=_format_row_id("Product_"),
            category=_round_robin(CATEGORIES),
            brand=_round_robin(BRANDS),
            price=price,
            cost=price * self._percentage("cost", 45, 70),
            is_active=lit(True),
        )

    def stores(self) -> DataFrame:
        """Generate stores that opened in the last 5000 days."""
        return self._table(
            STORES,
            store_name=_format_row_id("Store_"),
            city=_round_robin(STORE_CITIES),
            country=lit(COUNTRY),
            manager_name=_format_row_id("Manager_"),
            opening_date=self._within_days("opening_date", 5000),
        )

    def employees(self) -> DataFrame:
        """Generate employees at random stores, hired in the last ten years, with monthly salaries of 3000 to 10000."""
        return self._table(
            EMPLOYEES,
            employee_name=_format_row_id("Employee_"),
            department=_round_robin(DEPARTMENTS),
            employment_type=_round_robin(EMPLOYMENT_TYPES),
            hire_date=self._within_days("hire_date", 3650),
            salary=self._amount("salary", 3000, 10000),
            store_id=self._any_id("workplace", STORES),
        )

    def order_items(self) -> DataFrame:
        """Generate lines of 1 to 10 units with up to 30% off. Line n references order n, so excess lines are orphans."""
        quantity = self._draw("quantity", 1, 10).cast("int")
        unit_price = self._amount("unit_price", 5, 505)
        return self._table(
            ORDER_ITEMS,
            order_id=col("id"),
            product_id=self._any_id("product_sold", PRODUCTS),
            quantity=quantity,
            unit_price=unit_price,
            discount_amount=quantity * unit_price * self._percentage("discount", 0, 30),
        )

    def orders(self) -> DataFrame:
        """Generate orders from the last five years, with amounts equal to the net total of their lines."""
        headers_df = self._table(
            ORDERS,
            customer_id=self._any_id("buyer", CUSTOMERS),
            store_id=self._any_id("point_of_sale", STORES),
            order_timestamp=self._within_days("order_timestamp", 1825),
            order_status=_round_robin(ORDER_STATUSES),
            payment_method=_round_robin(PAYMENT_METHODS),
            shipping_city=_round_robin(SHIPPING_CITIES),
            shipping_country=lit(COUNTRY),
            total_order_amount=lit(None),
        )
        return reprice_orders_from_lines(
            headers_df, self.order_items().where(col("order_id") <= self.size(ORDERS))
        )

    def inventory(self) -> DataFrame:
        """Generate stock levels of 0 to 999 units for random products, stores and dates in the last five years."""
        return self._table(
            INVENTORY,
            product_id=self._any_id("product_counted", PRODUCTS),
            store_id=self._any_id("stockroom", STORES),
            inventory_date=self._within_days("inventory_date", 1825),
            stock_level=self._draw("stock_level", 0, 999),
            inventory_movement=_round_robin(STOCK_MOVEMENTS),
        )

    def _table(self, table: InputTable, **columns: Column) -> DataFrame:
        source_system = TABLE_SIZES_AND_SOURCE_SYSTEMS[table][1]
        columns |= {
            table.key: col("id"),
            "source_system": lit(source_system),
            LOADED_AT: wall_clock(self.loaded_at),
        }
        typed_columns = [
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in table.schema
        ]
        return self.spark.range(1, self.size(table) + 1).select(*typed_columns)

    def _draw(self, salt: str, low: int, high: int) -> Column:
        return low + pmod(
            xxhash64(lit(f"{self.seed}:{salt}"), "id"), lit(high - low + 1)
        )

    def _any_id(self, salt: str, table: InputTable) -> Column:
        return self._draw(salt, 1, self.size(table))

    def _amount(self, salt: str, low: int, high: int) -> Column:
        return self._draw(salt, low * 100, high * 100).cast("decimal(9,0)") * lit(
            Decimal("0.01")
        )

    def _percentage(self, salt: str, low: int, high: int) -> Column:
        return self._amount(salt, low, high).cast("decimal(5,2)") * lit(Decimal("0.01"))

    def _within_days(self, salt: str, days: int) -> Column:
        return timestamp_add(
            "DAY", -self._draw(salt, 0, days - 1), wall_clock(self.loaded_at)
        )


def _format_row_id(prefix: str, suffix: str = "") -> Column:
    return concat(lit(prefix), col("id").cast("string"), lit(suffix))


def _round_robin(values: Sequence[str]) -> Column:
    return get(lit(list(values)), (col("id") % len(values)).cast("int"))
