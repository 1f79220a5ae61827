"""Tests of the analytical queries against hand-calculated results for a six-order dataset.

The synthetic dataset includes conflicting rows for one order, a duplicate item, a duplicate review, null IDs,
a reference to a missing order, a tie between sellers, and out-of-sequence order timestamps.
"""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.model import APPROVED_AT, DELIVERED, SHIPPED_AT, TABLES
from tallyhouse.operators.frames import literal_table
from tallyhouse.registry import discover_queries
from tallyhouse.sources.datasets import ORDER_UPDATE_SCHEMA
from tests.compare import assert_same_rows
from tests.support import check_selected_names

# One line per row, with columns in schema order. Dashes and omitted trailing columns are null.
SHOP_DATA = {
    "customers": """
        c1 ana 01409 Porto sp
        c2 ana 01409 porto SP
        c3 bo  88000 porto RJ
        c4 -   88000 -     -
    """,
    "orders": """
        o1 c1 delivered 2024-01-30 2024-01-30 2024-01-31 2024-02-01 2024-02-05
        o1 c3 shipped   2024-01-01
        o2 c2 delivered 2024-02-01 2024-02-03 2024-02-02 2024-02-05 2024-02-04
        o3 c3 shipped   2024-02-02 2024-02-05 2024-02-04 2024-02-03
        o4 c4 canceled  2024-02-02
        o5 c9 -         2024-02-03 -          2024-02-05 2024-02-04
        -  c1 delivered 2024-02-01 2024-02-03 2024-02-02
    """,
    "order_items": """
        o1 1 p1 s1 2024-01-30 10 1
        o1 1 p1 s1 2024-01-30 10 1
        o1 2 p2 s2 2024-02-09 5  -
        o2 1 p1 s2 2024-02-01 15 2
        o3 1 p9 s3 -          -  3
        o6 1 p1 s9 -          -4 0
        -  1 p2 -  -          7  0
    """,
    "order_payments": """
        o1 1 voucher     1 20
        o1 2 credit_card 2 7.01
        o2 1 credit_card 1 17.02
        o3 1 voucher     1 -
        o3 2 voucher     0 3
        o4 1 voucher     1 9
        -  1 voucher     1 2
    """,
    "order_reviews": """
        r1 o1 5 - - 2024-02-02 2024-02-03
        r1 o1 5 - - 2024-02-02 2024-02-03
        r2 o2 2 - - 2024-02-06 2024-02-07
        r3 o2 5 - - 2024-02-06 2024-02-07
        r4 o2 6 - - 2024-02-06 2024-02-07
        r5 o3 1 - - 2024-02-06 2024-02-07
    """,
    "products": """
        p1 books - - - 300 20 2 14
        p1 toys  - - - 0   20 2 14
        p2 -     - - - -1  9  9 9
        p2 -     - - - 50  -  1 1
    """,
    "sellers": """
        s1 01409 porto SP
        s2 01409 serra SP
        s3 88000 porto RJ
    """,
    "product_category_name_translation": "",
}

# Each update is (update ID, day of January 2025, delete flag, order ID, status).
UPDATES = [
    (1, 2, False, "o3", "shipped"),
    (3, 3, False, "o3", "delivered"),
    (2, 3, False, "o3", "canceled"),
    (3, 3, False, "o3", "delivered"),
    (5, 4, True, "o4", None),
    (4, 5, False, "o4", "canceled"),
    (6, 5, False, None, "created"),
]

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


def february_dates(*days: int | None) -> list[datetime | None]:
    return [day and datetime(2024, 2, day) for day in days]


EXPECTED = {
    "sales_cube": [
        (0, JAN, "books", "sp", 2, "20", 1, 1),
        (0, JAN, "Unknown", "sp", 1, "5", 1, 1),
        (0, FEB, "books", "SP", 1, "15", 1, 1),
        (0, FEB, "Unknown", "RJ", 1, None, 1, 1),
        (0, None, "books", None, 1, "-4", 1, 0),
        (0, None, "Unknown", None, 1, "7", 0, 0),
        (1, JAN, "books", None, 2, "20", 1, 1),
        (1, JAN, "Unknown", None, 1, "5", 1, 1),
        (1, FEB, "books", None, 1, "15", 1, 1),
        (1, FEB, "Unknown", None, 1, None, 1, 1),
        (1, None, "books", None, 1, "-4", 1, 0),
        (1, None, "Unknown", None, 1, "7", 0, 0),
        (2, JAN, None, "sp", 3, "25", 1, 1),
        (2, FEB, None, "SP", 1, "15", 1, 1),
        (2, FEB, None, "RJ", 1, None, 1, 1),
        (2, None, None, None, 2, "3", 1, 0),
        (3, JAN, None, None, 3, "25", 1, 1),
        (3, FEB, None, None, 2, "15", 2, 2),
        (3, None, None, None, 2, "3", 1, 0),
        (4, None, "books", "sp", 2, "20", 1, 1),
        (4, None, "books", "SP", 1, "15", 1, 1),
        (4, None, "books", None, 1, "-4", 1, 0),
        (4, None, "Unknown", "sp", 1, "5", 1, 1),
        (4, None, "Unknown", "RJ", 1, None, 1, 1),
        (4, None, "Unknown", None, 1, "7", 0, 0),
        (5, None, "books", None, 4, "31", 3, 1),
        (5, None, "Unknown", None, 3, "12", 2, 2),
        (6, None, None, "sp", 3, "25", 1, 1),
        (6, None, None, "SP", 1, "15", 1, 1),
        (6, None, None, "RJ", 1, None, 1, 1),
        (6, None, None, None, 2, "3", 1, 0),
        (7, None, None, None, 7, "43", 4, 2),
    ],
    "customer_cohorts": [
        (JAN, 0, 1, 1, 1.0, 1, "25"),
        (JAN, 1, 1, 1, 1.0, 1, "15"),
        (FEB, 0, 1, 1, 1.0, 1, None),
    ],
    "customer_geo": [
        ("SP", "porto", 1, 2, "40"),
        ("RJ", "porto", 1, 1, None),
        (None, None, 0, 1, None),
    ],
    "seller_geo": [
        ("SP", 1, "s1", "porto", 2, "20", "40", 0.5),
        ("SP", 2, "s2", "serra", 2, "20", "40", 0.5),
        ("RJ", 1, "s3", "porto", 1, "0", "0", None),
        (None, 1, "s9", None, 1, "-4", "-4", 1.0),
    ],
    "seller_scorecard": [
        ("s1", 2, 1, "20", 2, 2, 5.0),
        ("s2", 2, 2, "20", 0, 4, 4.25),
        ("s3", 1, 1, None, 0, 1, 1.0),
        ("s9", 1, 1, "-4", 0, 0, None),
    ],
    "order_backlog_daily": [
        (date(2024, 1, 30), 1, 0, 1),
        (date(2024, 1, 31), 0, 0, 1),
        (date(2024, 2, 1), 1, 1, 1),
        (date(2024, 2, 2), 1, 0, 2),
        (date(2024, 2, 3), 1, 0, 3),
        (date(2024, 2, 4), 0, 0, 3),
        (date(2024, 2, 5), 0, 1, 2),
    ],
    "order_status_history": [
        ("o1", 1, "delivered", None, None, True),
        ("o2", 1, "delivered", None, None, True),
        ("o3", 1, "shipped", None, datetime(2025, 1, 3), False),
        ("o3", 2, "delivered", datetime(2025, 1, 3), None, True),
        ("o4", 1, "canceled", None, datetime(2025, 1, 4), False),
        ("o4", 2, "canceled", datetime(2025, 1, 5), None, True),
        ("o5", 1, None, None, None, True),
    ],
    # Review scores 5, 5, 2, 5 correspond to delivery times of 2, 2, 4, 4 days.
    "review_vs_delivery": [
        (2, 1, 4.0, 1.0, -1 / math.sqrt(3)),
        (5, 3, 8 / 3, 1 / 3, -1 / math.sqrt(3)),
    ],
    "recon_order_payments": [
        ("o1", "27", "27.01", "0.01", "matched"),
        ("o2", "17", "17.02", "0.02", "overpaid"),
        ("o3", "3", "0", "-3", "underpaid"),
        ("o4", "0", "9", "9", "no_items"),
        ("o6", "-4", "0", "4", "no_payment"),
    ],
    "payment_gap": [
        ("matched", 1, "27", "27.01", "0.01"),
        ("overpaid", 1, "17", "17.02", "0.02"),
        ("underpaid", 1, "3", "0", "-3"),
        ("no_items", 1, "0", "9", "9"),
        ("no_payment", 1, "-4", "0", "4"),
        ("no_order_id", 0, "7", "2", "-5"),
        ("total", 5, "50", "55.03", "5.03"),
    ],
    "fanout_audit": [
        (True, True, 1, 12, "25", "100", "27.01", "162.06"),
        (False, False, 1, 1, "15", "15", "17.02", "17.02"),
        (False, True, 1, 2, "0", "0", "3", "3"),
    ],
    "anomaly_investigation": [(2, 2, 1, 3, 2, 2, 1, 2, 2, 1, 2, 1, 2)],
    "inv_status_distribution": [("delivered", 1, 50.0), ("shipped", 1, 50.0)],
    "inv_examples": [
        ("A", 1, "o2", "delivered", *february_dates(1, 3, 2, 5)),
        ("A", 2, "o3", "shipped", *february_dates(2, 5, 4, 3)),
        ("A", 3, None, "delivered", *february_dates(1, 3, 2, None)),
        ("B", 1, "o3", "shipped", *february_dates(2, 5, 4, 3)),
        ("B", 2, "o5", None, *february_dates(3, None, 5, 4)),
    ],
    "inv_affected_products": [
        ("p1", "0", "20", "2", "14", False, True),
        ("p2", "50", None, "1", "1", True, True),
    ],
    "inv_rule_overlap": [
        (
            "customers",
            "COMP-customers-customer_city",
            "COMP-customers-customer_state",
            1,
            1,
            1,
            1,
        ),
        (
            "customers",
            "COMP-customers-customer_city",
            "COMP-customers-customer_unique_id",
            1,
            1,
            1,
            1,
        ),
        (
            "customers",
            "COMP-customers-customer_state",
            "COMP-customers-customer_unique_id",
            1,
            1,
            1,
            1,
        ),
        (
            "order_payments",
            "COMP-order_payments-order_id",
            "REF-order_payments-orders",
            1,
            1,
            1,
            1,
        ),
        (
            "orders",
            "COMP-orders-order_estimated_delivery_date",
            "COMP-orders-order_id",
            5,
            1,
            1,
            5,
        ),
        (
            "orders",
            "COMP-orders-order_estimated_delivery_date",
            "COMP-orders-order_status",
            5,
            1,
            1,
            5,
        ),
        (
            "orders",
            "COMP-orders-order_estimated_delivery_date",
            f"DATE-{APPROVED_AT} <= {SHIPPED_AT}",
            5,
            2,
            1,
            6,
        ),
        (
            "orders",
            "COMP-orders-order_estimated_delivery_date",
            f"DATE-{SHIPPED_AT} <= {DELIVERED}",
            5,
            1,
            1,
            5,
        ),
        (
            "orders",
            "COMP-orders-order_estimated_delivery_date",
            "REF-orders-customers",
            5,
            1,
            1,
            5,
        ),
        ("orders", "COMP-orders-order_status", "REF-orders-customers", 1, 1, 1, 1),
        (
            "orders",
            f"DATE-{APPROVED_AT} <= {SHIPPED_AT}",
            f"DATE-{SHIPPED_AT} <= {DELIVERED}",
            2,
            1,
            1,
            2,
        ),
        (
            "order_items",
            "COMP-order_items-order_id",
            "COMP-order_items-seller_id",
            1,
            1,
            1,
            1,
        ),
        (
            "order_items",
            "COMP-order_items-order_id",
            "COMP-order_items-shipping_limit_date",
            1,
            3,
            1,
            3,
        ),
        (
            "order_items",
            "COMP-order_items-order_id",
            "REF-order_items-orders",
            1,
            2,
            1,
            2,
        ),
        (
            "order_items",
            "COMP-order_items-order_id",
            "REF-order_items-sellers",
            1,
            2,
            1,
            2,
        ),
        (
            "order_items",
            "COMP-order_items-price",
            "COMP-order_items-shipping_limit_date",
            1,
            3,
            1,
            3,
        ),
        (
            "order_items",
            "COMP-order_items-price",
            "REF-order_items-products",
            1,
            1,
            1,
            1,
        ),
        (
            "order_items",
            "COMP-order_items-seller_id",
            "COMP-order_items-shipping_limit_date",
            1,
            3,
            1,
            3,
        ),
        (
            "order_items",
            "COMP-order_items-seller_id",
            "REF-order_items-orders",
            1,
            2,
            1,
            2,
        ),
        (
            "order_items",
            "COMP-order_items-seller_id",
            "REF-order_items-sellers",
            1,
            2,
            1,
            2,
        ),
        (
            "order_items",
            "COMP-order_items-shipping_limit_date",
            "DOM-order_items-price",
            3,
            1,
            1,
            3,
        ),
        (
            "order_items",
            "COMP-order_items-shipping_limit_date",
            "REF-order_items-orders",
            3,
            2,
            2,
            3,
        ),
        (
            "order_items",
            "COMP-order_items-shipping_limit_date",
            "REF-order_items-products",
            3,
            1,
            1,
            3,
        ),
        (
            "order_items",
            "COMP-order_items-shipping_limit_date",
            "REF-order_items-sellers",
            3,
            2,
            2,
            3,
        ),
        ("order_items", "DOM-order_items-price", "REF-order_items-orders", 1, 2, 1, 2),
        ("order_items", "DOM-order_items-price", "REF-order_items-sellers", 1, 2, 1, 2),
        (
            "order_items",
            "REF-order_items-orders",
            "REF-order_items-sellers",
            2,
            2,
            2,
            2,
        ),
    ],
}


def with_amounts(row: tuple) -> tuple:
    """Convert the numeric strings in an expected row to Decimal amounts with two decimal places."""
    amount_mask = [
        isinstance(value, str) and value.lstrip("-")[0].isdigit() for value in row
    ]
    return tuple(
        round(Decimal(value), 2) if is_amount else value
        for value, is_amount in zip(row, amount_mask, strict=True)
    )


@pytest.fixture(scope="class")
def comparisons(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    for name, text in SHOP_DATA.items():
        parsed_rows = [
            [None if cell == "-" else cell for cell in line.split()]
            for line in text.strip().splitlines()
        ]
        rows = [
            row + [None] * (len(TABLES[name].columns) - len(row)) for row in parsed_rows
        ]
        literal_table(spark, rows, TABLES[name].staging_schema.toDDL()).write.parquet(
            f"{data_dir}/raw_{name}.parquet"
        )
    updates = [
        (
            update_id,
            datetime(2025, 1, day),
            is_deleted,
            order_id,
            None,
            status,
            *[None] * 5,
        )
        for update_id, day, is_deleted, order_id, status in UPDATES
    ]
    literal_table(spark, updates, ORDER_UPDATE_SCHEMA.toDDL()).write.parquet(
        f"{data_dir}/order_updates.parquet"
    )

    def check_query(name):
        result = discover_queries()[name](spark, str(data_dir))
        assert_same_rows(result.collect(), list(map(with_amounts, EXPECTED[name])))

    return check_selected_names(request, check_query)


class TestByHand:
    @pytest.mark.parametrize("name", EXPECTED)
    def test_result(self, comparisons, name):
        comparisons[name].result()
