"""Data quality rules for the typed wholesale schema: TPC-H-style customers, orders and line items."""

from __future__ import annotations

from tallyhouse.quality.rules import after_parent, foreign_key, not_null, unique, valid

WHOLESALE_TABLES = ("customer", "orders", "lineitem", "part", "supplier")

LINEITEM_ORDER_FK = foreign_key("lineitem", "l_orderkey", "orders", "o_orderkey")

WHOLESALE_RULES = (
    not_null("orders", "o_custkey"),
    not_null("orders", "o_orderdate"),
    not_null("lineitem", "l_shipdate"),
    unique("lineitem", "l_orderkey", "l_linenumber"),
    foreign_key("orders", "o_custkey", "customer", "c_custkey"),
    LINEITEM_ORDER_FK,
    foreign_key("lineitem", "l_partkey", "part", "p_partkey"),
    foreign_key("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    valid("customer", "c_acctbal", bad="{value} < 0"),
    valid("lineitem", "l_quantity", bad="{value} <= 0"),
    after_parent(LINEITEM_ORDER_FK, earlier="o_orderdate", later="l_shipdate"),
)
