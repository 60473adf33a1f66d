"""The data dictionary: columns, types, keys and string length limits for every input."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import length
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

from starmart.functions.columns import any_of

AMOUNT = DecimalType(18, 2)


@dataclass(frozen=True)
class Table:
    """An input table definition. `key` is the merge key used to apply changes."""

    name: str
    key: tuple[str, ...]
    types: Mapping[str, DataType]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def is_dimension(self) -> bool:
        """Whether this is a dimension table, where every row requires a unique, non-null key."""
        return self.name.startswith("dim_")

    @property
    def text_limits(self) -> dict[str, int]:
        return {
            name: dtype.length
            for name, dtype in self.types.items()
            if isinstance(dtype, VarcharType)
        }

    @property
    def schema(self) -> StructType:
        """The read schema. Strings are not truncated; the data quality jobs report length violations."""
        limits = self.text_limits
        return StructType(
            [
                StructField(name, StringType() if name in limits else dtype)
                for name, dtype in self.types.items()
            ]
        )

    def has_long_text(self) -> Column:
        """Return a predicate that is true when any string exceeds its column's length limit."""
        return any_of(length(name) > limit for name, limit in self.text_limits.items())


@dataclass(frozen=True)
class SourceTable(Table):
    """A raw extract or change feed that supplies rows for the star schema table `target`."""

    target: Table


SALES = Table(
    "fact_sales",
    ("order_number", "product_key"),
    {
        "order_number": VarcharType(20),
        "product_key": LongType(),
        "customer_key": LongType(),
        "order_date": DateType(),
        "shipping_date": DateType(),
        "due_date": DateType(),
        "sales_amount": AMOUNT,
        "quantity": IntegerType(),
        "price": AMOUNT,
    },
)

CUSTOMERS = Table(
    "dim_customers",
    ("customer_key",),
    {
        "customer_key": LongType(),
        "customer_id": LongType(),
        "customer_number": VarcharType(20),
        "first_name": VarcharType(50),
        "last_name": VarcharType(50),
        "country": VarcharType(50),
        "marital_status": VarcharType(15),
        "gender": VarcharType(10),
        "birthdate": DateType(),
        "create_date": DateType(),
    },
)

PRODUCTS = Table(
    "dim_products",
    ("product_key",),
    {
        "product_key": LongType(),
        "product_id": LongType(),
        "product_number": VarcharType(30),
        "product_name": VarcharType(100),
        "category_id": VarcharType(10),
        "category": VarcharType(50),
        "subcategory": VarcharType(50),
        "maintenance": VarcharType(5),
        "cost": AMOUNT,
        "product_line": VarcharType(20),
        "start_date": DateType(),
    },
)

STAR = (SALES, CUSTOMERS, PRODUCTS)

STOCK = Table(
    "stock_levels",
    ("product_key", "stock_date"),
    {
        "product_key": LongType(),
        "stock_date": DateType(),
        "units_on_hand": IntegerType(),
    },
)


def _define_extract(name: str, target: Table) -> SourceTable:
    """Define an extract with one row per raw CSV line."""
    types = {"line_id": LongType(), "file_name": StringType(), "line": StringType()}
    return SourceTable(name, ("line_id",), types, target)


def _define_feed(name: str, target: Table) -> SourceTable:
    """Define a CDC feed with one row per event delivery: envelope columns followed by the full after-image."""
    envelope = {
        "change_id": LongType(),
        "op": StringType(),
        "changed_at": TimestampType(),
        "published_at": TimestampType(),
    }
    return SourceTable(name, ("change_id",), {**envelope, **target.types}, target)


SALES_CSV = _define_extract("sales_csv", SALES)
CUSTOMERS_CSV = _define_extract("customers_csv", CUSTOMERS)
PRODUCTS_CSV = _define_extract("products_csv", PRODUCTS)
EXTRACTS = (SALES_CSV, CUSTOMERS_CSV, PRODUCTS_CSV)

SALES_FEED = _define_feed("sales_feed", SALES)
CUSTOMER_FEED = _define_feed("customer_feed", CUSTOMERS)
PRODUCT_FEED = _define_feed("product_feed", PRODUCTS)
FEEDS = (SALES_FEED, CUSTOMER_FEED, PRODUCT_FEED)
