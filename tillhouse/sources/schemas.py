"""Schema definitions for all input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

LOADED_AT = "ingestion_date"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong data type."""


class InputTable:
    """The name and schema of an input table. The first column is its key.

    Varchar columns are read as unbounded strings; the load jobs enforce the maximum lengths in ``widths``.
    """

    def __init__(self, name: str, /, **columns: DataType):
        self.name = name
        self.columns = columns
        self.key = next(iter(columns))
        self.widths = {
            column: data_type.length
            for column, data_type in columns.items()
            if isinstance(data_type, VarcharType)
        }
        self.schema = StructType(
            [
                StructField(
                    column, StringType() if column in self.widths else data_type
                )
                for column, data_type in columns.items()
            ]
        )

    def check(self, actual_schema: StructType, optional: tuple[str, ...] = ()) -> None:
        """Validate ``actual_schema`` against the declared column names and types. Extra columns are ignored."""
        # Whether a Parquet timestamp is inferred with or without a time zone depends on session settings.
        actual_types = {
            field.name: _TIME if field.dataType == TimestampType() else field.dataType
            for field in actual_schema
        }
        errors = []
        for field in self.schema:
            actual_type = actual_types.get(field.name)
            if actual_type is None and field.name not in optional:
                errors.append(f"{field.name} is missing")
            elif actual_type is not None and actual_type != field.dataType:
                errors.append(
                    f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
                )
        if errors:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(errors)}")


_ID = LongType()
_TIME = TimestampNTZType()
_PRICE = DecimalType(10, 2)
_AMOUNT = DecimalType(12, 2)

# The last two columns of every raw table record each row's source system and load time.
_PROVENANCE_COLUMNS = {"source_system": VarcharType(50), LOADED_AT: _TIME}

CUSTOMERS = InputTable(
    "customers_raw",
    customer_id=_ID,
    customer_name=VarcharType(100),
    email=VarcharType(150),
    region=VarcharType(50),
    signup_date=_TIME,
    **_PROVENANCE_COLUMNS,
)
PRODUCTS = InputTable(
    "products_raw",
    product_id=_ID,
    product_name=VarcharType(200),
    category=VarcharType(100),
    brand=VarcharType(100),
    price=_PRICE,
    cost=_PRICE,
    is_active=BooleanType(),
    **_PROVENANCE_COLUMNS,
)
STORES = InputTable(
    "stores_raw",
    store_id=_ID,
    store_name=VarcharType(150),
    city=VarcharType(100),
    country=VarcharType(100),
    manager_name=VarcharType(100),
    opening_date=DateType(),
    **_PROVENANCE_COLUMNS,
)
EMPLOYEES = InputTable(
    "employees_raw",
    employee_id=_ID,
    employee_name=VarcharType(150),
    department=VarcharType(100),
    employment_type=VarcharType(50),
    hire_date=DateType(),
    salary=_AMOUNT,
    store_id=_ID,
    **_PROVENANCE_COLUMNS,
)
ORDERS = InputTable(
    "orders_raw",
    order_id=_ID,
    customer_id=_ID,
    store_id=_ID,
    order_timestamp=_TIME,
    order_status=VarcharType(50),
    payment_method=VarcharType(50),
    shipping_city=VarcharType(100),
    shipping_country=VarcharType(100),
    total_order_amount=_AMOUNT,
    **_PROVENANCE_COLUMNS,
)
ORDER_ITEMS = InputTable(
    "order_items_raw",
    order_item_id=_ID,
    order_id=_ID,
    product_id=_ID,
    quantity=IntegerType(),
    unit_price=_PRICE,
    discount_amount=_PRICE,
    **_PROVENANCE_COLUMNS,
)
INVENTORY = InputTable(
    "inventory_raw",
    inventory_event_id=_ID,
    product_id=_ID,
    store_id=_ID,
    inventory_date=_TIME,
    stock_level=IntegerType(),
    inventory_movement=VarcharType(50),
    **_PROVENANCE_COLUMNS,
)
RAW_TABLES = (CUSTOMERS, PRODUCTS, STORES, EMPLOYEES, ORDERS, ORDER_ITEMS, INVENTORY)

CUSTOMER_EXTRACTS = InputTable(
    "customer_extracts", **CUSTOMERS.columns, extracted_at=_TIME
)
ORDER_CORRECTIONS = InputTable(
    "order_corrections",
    correction_id=_ID,
    order_id=_ID,
    new_status=StringType(),
    new_amount=_AMOUNT,
    requested_at=_TIME,
)
ORDER_EXPORT_LINES = InputTable(
    "order_export_lines",
    line_id=_ID,
    file_name=StringType(),
    line_text=StringType(),
    received_at=_TIME,
)
INPUT_TABLES = (*RAW_TABLES, CUSTOMER_EXTRACTS, ORDER_CORRECTIONS, ORDER_EXPORT_LINES)
