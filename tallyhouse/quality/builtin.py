"""The 69 built-in data quality rules applied to every load of the marketplace exports."""

from __future__ import annotations

from itertools import pairwise

from tallyhouse.model import (
    FOREIGN_KEYS,
    LISTING_COUNT_COLUMNS,
    MILESTONE_COLUMNS,
    TABLES,
    TRANSLATIONS,
    ColumnKind,
)
from tallyhouse.quality.rules import (
    Severity,
    foreign_key,
    in_order,
    not_null,
    unique,
    valid,
)

# Columns that can legitimately be null. Missing values in them only produce a warning.
OPTIONAL_COLUMNS = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "review_comment_title",
    "review_comment_message",
    "product_category_name",
)

# SQL condition templates matching out-of-range values, keyed by table and column.
INVALID_VALUE_CONDITIONS = {
    ("order_items", "price"): "{value} < 0",
    ("order_items", "freight_value"): "{value} < 0",
    ("order_payments", "payment_value"): "{value} < 0",
    ("order_payments", "payment_installments"): "{value} < 1",
    ("order_payments", "payment_sequential"): "{value} < 1",
    ("order_reviews", "review_score"): "{value} < 1 OR {value} > 5",
    ("products", "product_weight_g"): "{value} <= 0",
    ("products", "product_length_cm"): "{value} <= 0",
    ("products", "product_height_cm"): "{value} <= 0",
    ("products", "product_width_cm"): "{value} <= 0",
}

COMPLETENESS_RULES = tuple(
    not_null(
        spec.name, column, Severity.LOW if column in OPTIONAL_COLUMNS else Severity.HIGH
    )
    for spec in TABLES.values()
    for column in spec.columns
    if spec is not TRANSLATIONS and column not in LISTING_COUNT_COLUMNS
)
UNIQUENESS_RULES = tuple(unique(spec.name, *spec.key) for spec in TABLES.values())
REFERENTIAL_RULES = tuple(
    foreign_key(key.child, key.column, key.parent) for key in FOREIGN_KEYS
)
VALIDITY_RULES = tuple(
    valid(table, column, condition, read_as=TABLES[table].kinds[column])
    for (table, column), condition in INVALID_VALUE_CONDITIONS.items()
)
CONSISTENCY_RULES = tuple(
    in_order(
        "orders", earlier, later, read_as=ColumnKind.TIME, required=MILESTONE_COLUMNS
    )
    for earlier, later in pairwise(MILESTONE_COLUMNS)
)

BUILTIN_RULES = (
    *COMPLETENESS_RULES,
    *UNIQUENESS_RULES,
    *REFERENTIAL_RULES,
    *VALIDITY_RULES,
    *CONSISTENCY_RULES,
)

# High-severity rules that can be evaluated from a single row's values.
SEVERE_VALUE_RULES = tuple(
    rule
    for rule in (*COMPLETENESS_RULES, *VALIDITY_RULES, *CONSISTENCY_RULES)
    if rule.severity is Severity.HIGH
)

# High-severity rules that flag individual rows. Uniqueness rules are excluded because they count keys.
SEVERE_ROW_RULES = (*SEVERE_VALUE_RULES, *REFERENTIAL_RULES)
