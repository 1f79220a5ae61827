"""The marketplace's data model: its eight tables, their column types, primary keys and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql.types import StringType, StructField, StructType


class ColumnKind(StrEnum):
    """The logical type of a staging column, which is stored as a string."""

    TEXT = "text"
    INT = "int"
    NUMBER = "number"
    TIME = "time"


@dataclass(frozen=True)
class TableSpec:
    """The schema and primary key of an exported table. The source enforces no constraints, including the key."""

    name: str
    key: tuple[str, ...]
    kinds: dict[str, ColumnKind]
    has_free_text: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    @property
    def typed_columns(self) -> list[str]:
        """The columns with a numeric or timestamp logical type."""
        return [
            column for column, kind in self.kinds.items() if kind is not ColumnKind.TEXT
        ]

    @property
    def staging_schema(self) -> StructType:
        """An all-string schema that preserves leading zeros and unparseable values for validation."""
        return StructType([StructField(column, StringType()) for column in self.kinds])


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child.column`` to the parent table's column of the same name."""

    child: str
    column: str
    parent: str


PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

# Order lifecycle timestamps, in expected chronological order.
MILESTONE_COLUMNS = (PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED)

WEIGHT_COLUMN = "product_weight_g"
MEASUREMENT_COLUMNS = (
    WEIGHT_COLUMN,
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# The "lenght" misspelling matches the source exports.
LISTING_COUNT_COLUMNS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
)

# Fallback category for sales of products that are uncategorised or missing from the products table.
UNKNOWN_CATEGORY = "Unknown"

CUSTOMERS = TableSpec(
    "customers",
    key=("customer_id",),
    kinds={
        "customer_id": ColumnKind.TEXT,
        "customer_unique_id": ColumnKind.TEXT,
        "customer_zip_code_prefix": ColumnKind.TEXT,
        "customer_city": ColumnKind.TEXT,
        "customer_state": ColumnKind.TEXT,
    },
)
ORDERS = TableSpec(
    "orders",
    key=("order_id",),
    kinds={
        "order_id": ColumnKind.TEXT,
        "customer_id": ColumnKind.TEXT,
        "order_status": ColumnKind.TEXT,
        **dict.fromkeys((*MILESTONE_COLUMNS, ESTIMATED_DELIVERY_AT), ColumnKind.TIME),
    },
)
ORDER_ITEMS = TableSpec(
    "order_items",
    key=("order_id", "order_item_id"),
    kinds={
        "order_id": ColumnKind.TEXT,
        "order_item_id": ColumnKind.INT,
        "product_id": ColumnKind.TEXT,
        "seller_id": ColumnKind.TEXT,
        "shipping_limit_date": ColumnKind.TIME,
        "price": ColumnKind.NUMBER,
        "freight_value": ColumnKind.NUMBER,
    },
)
ORDER_PAYMENTS = TableSpec(
    "order_payments",
    key=("order_id", "payment_sequential"),
    kinds={
        "order_id": ColumnKind.TEXT,
        "payment_sequential": ColumnKind.INT,
        "payment_type": ColumnKind.TEXT,
        "payment_installments": ColumnKind.INT,
        "payment_value": ColumnKind.NUMBER,
    },
)
ORDER_REVIEWS = TableSpec(
    "order_reviews",
    key=("review_id", "order_id"),
    kinds={
        "review_id": ColumnKind.TEXT,
        "order_id": ColumnKind.TEXT,
        "review_score": ColumnKind.INT,
        "review_comment_title": ColumnKind.TEXT,
        "review_comment_message": ColumnKind.TEXT,
        "review_creation_date": ColumnKind.TIME,
        "review_answer_timestamp": ColumnKind.TIME,
    },
    has_free_text=True,
)
PRODUCTS = TableSpec(
    "products",
    key=("product_id",),
    kinds={
        "product_id": ColumnKind.TEXT,
        "product_category_name": ColumnKind.TEXT,
        **dict.fromkeys(
            (*LISTING_COUNT_COLUMNS, *MEASUREMENT_COLUMNS), ColumnKind.NUMBER
        ),
    },
)
SELLERS = TableSpec(
    "sellers",
    key=("seller_id",),
    kinds={
        "seller_id": ColumnKind.TEXT,
        "seller_zip_code_prefix": ColumnKind.TEXT,
        "seller_city": ColumnKind.TEXT,
        "seller_state": ColumnKind.TEXT,
    },
)
TRANSLATIONS = TableSpec(
    "product_category_name_translation",
    key=("product_category_name",),
    kinds={
        "product_category_name": ColumnKind.TEXT,
        "product_category_name_english": ColumnKind.TEXT,
    },
)

TABLES = {
    spec.name: spec
    for spec in (
        CUSTOMERS,
        ORDERS,
        ORDER_ITEMS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
        PRODUCTS,
        SELLERS,
        TRANSLATIONS,
    )
}

FOREIGN_KEYS = (
    ForeignKey("orders", "customer_id", "customers"),
    ForeignKey("order_items", "order_id", "orders"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("order_items", "seller_id", "sellers"),
    ForeignKey("order_payments", "order_id", "orders"),
    ForeignKey("order_reviews", "order_id", "orders"),
)
