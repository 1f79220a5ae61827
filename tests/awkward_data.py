"""Small, deliberately corrupted datasets for edge-case tests. All IDs, names and text are synthetic.

Values are sampled from small pools, so duplicate, conflicting and orphaned keys are far more common
than in real exports. Keys are also skewed: the first ID in each pool accounts for a third of all rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.model import ORDER_REVIEWS, ORDERS, TABLES, ColumnKind, TableSpec
from tallyhouse.sources.datasets import UNBUNDLED_TABLES

ROW_COUNTS = {
    "customers": 150,
    "orders": 300,
    "order_items": 700,
    "order_payments": 250,
    "order_reviews": 120,
    "products": 200,
    "sellers": 30,
    "product_category_name_translation": 8,
}

EDGE_CASE_VALUES = {
    ColumnKind.INT: [
        "0",
        "-1",
        "05",
        " 3 ",
        "3\n",
        "+2",
        "1.0",
        "",
        "1234567890",
        "999999999",
        "\u0663",
        "7",
    ],
    ColumnKind.NUMBER: [
        *("0", "-0.004", "-5", "0.005", "-0.015", " 58.9 "),
        *("12,50", "1e3", ".5", "5.", "\t7", "", "n.d.", "0012"),
    ],
    ColumnKind.TIME: [
        "2023-02-30 10:15:00",
        "0000-01-01",
        "2023-11-05",
        " 2023-03-12 02:30:00 ",
        "2023-03-12 03:15:00",
        "2023-10-01 00:00:00",
        "2023-01-01 24:00:00",
        "2023-06-30 23:59:60",
        "2023-01-05T10:00:00",
        "2023-1-5",
        "2023-01-05 10:00",
        "",
    ],
}

TEXT_POOLS = {
    "order_status": [
        "delivered",
        "delivered",
        "shipped",
        "canceled",
        "unavailable",
        "DELIVERED",
        "delivered ",
        "",
    ],
    "payment_type": ["credit_card", "voucher", "Voucher", 'gift, "card"', ""],
    "category_name": [
        "livros",
        "casa",
        "Casa",
        "Unknown",
        "caf\u00e9",
        "cafe\u0301",
        "\U0001f381",
        "\uff21",
        "",
    ],
    "name_english": ["books", "home", "casa", "Unknown"],
    "state": ["SP", "sp", " SP", "RJ", ""],
    "city": ["porto", "PORTO ", "s\u00e3o luz", "sa\u0303o luz"],
    "zip_code_prefix": ["01409", "1409", "88000"],
    "comment_title": ["NA", "null", " ", "", "fine"],
    "comment_message": [
        'say "hi",\r\nthen go',
        "tab\tand\\slash\\",
        "line\nbreak",
        "lone\rreturn",
        "\U0001f600" * 5_000,
    ],
}

ID_POOL_SIZES = {
    "customer_id": 90,
    "customer_unique_id": 70,
    "order_id": 120,
    "product_id": 70,
    "seller_id": 14,
    "review_id": 90,
}

HEADER = ",".join(ORDER_REVIEWS.columns)
FILE_CONTENTS = [
    "",
    "\n\r\n",
    HEADER,
    f'\ufeff\n{HEADER}\r\na,b,5,NA,"x\r\ny",,\r\n\r\nc,d\n',
    f'{HEADER}\n1,2,3,4,5,6,7,\n1,2,3,4,5,6,7\n""\n \n,\n',
    f'{HEADER}\n"a""b"c"d,e"f,"\\",g\rh,"N/A", NA,"never closed\n,x',
    f'{HEADER}\nlong,"{"quote "" comma , " * 4_000}"\r',
    f"{HEADER.upper()}\na,b,5,,,,\n",
    f"{HEADER},extra\na,b,5,,,,\n",
]

ITEM_IDS = ["order_id", "product_id", "seller_id"]
REVIEW_TIMES = ["review_creation_date", "review_answer_timestamp"]
RULES = [
    (
        "it's-quoted",
        "COMPLETENESS",
        "sellers",
        ["seller_city"],
        "MEDIUM",
        None,
        None,
        None,
        None,
    ),
    (
        "two-columns",
        "COMPLETENESS",
        "sellers",
        ["seller_city", "seller_id"],
        "HIGH",
        None,
        None,
        None,
        None,
    ),
    (
        "same-twice",
        "UNIQUENESS",
        "orders",
        ["customer_id", "customer_id"],
        "HIGH",
        None,
        None,
        None,
        None,
    ),
    ("no-columns", "UNIQUENESS", "orders", [], "HIGH", None, None, None, None),
    ("null-column", "UNIQUENESS", "orders", [None], "HIGH", None, None, None, None),
    (
        "wide-key",
        "UNIQUENESS",
        "order_items",
        ITEM_IDS,
        "LOW",
        "nowhere",
        None,
        None,
        None,
    ),
    (
        "backwards",
        "REFERENTIAL",
        "orders",
        ["order_id"],
        "HIGH",
        "order_items",
        "order_id",
        None,
        None,
    ),
    (
        "to-itself",
        "REFERENTIAL",
        "orders",
        ["order_id"],
        "HIGH",
        "orders",
        "order_id",
        None,
        None,
    ),
    (
        "no-parent",
        "REFERENTIAL",
        "orders",
        ["order_id"],
        "HIGH",
        None,
        None,
        None,
        None,
    ),
    (
        "nan-bound",
        "VALIDITY",
        "order_items",
        ["price"],
        "HIGH",
        None,
        None,
        float("nan"),
        58.9,
    ),
    (
        "endless",
        "VALIDITY",
        "order_items",
        ["price"],
        "HIGH",
        None,
        None,
        0.01,
        float("inf"),
    ),
    (
        "unbounded",
        "VALIDITY",
        "customers",
        ["customer_zip_code_prefix"],
        "HIGH",
        None,
        None,
        None,
        None,
    ),
    (
        "as-number",
        "VALIDITY",
        "order_items",
        ["order_item_id"],
        "LOW",
        None,
        None,
        1.5,
        1e9,
    ),
    (
        "in-time",
        "CONSISTENCY",
        "order_reviews",
        REVIEW_TIMES,
        "HIGH",
        None,
        None,
        None,
        None,
    ),
    (
        "wrong-case",
        "COMPLETENESS",
        "Orders",
        ["order_id"],
        "HIGH",
        None,
        None,
        None,
        None,
    ),
    (
        "not-a-column",
        "COMPLETENESS",
        "orders",
        ["true OR order_id"],
        "HIGH",
        None,
        None,
        None,
        None,
    ),
    (
        "no-such-kind",
        "TIMELINESS",
        "orders",
        ["order_id"],
        "HIGH",
        None,
        None,
        None,
        None,
    ),
]

RULE_SCHEMA = pa.schema(
    {
        "rule_id": pa.string(),
        "quality_dimension": pa.string(),
        "table_name": pa.string(),
        "column_names": pa.list_(pa.string()),
        "severity": pa.string(),
        "parent_table": pa.string(),
        "parent_column": pa.string(),
        "min_value": pa.float64(),
        "max_value": pa.float64(),
    }
)
FILE_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "file_name": pa.string(), "content": pa.string()}
)
UPDATE_SCHEMA = pa.schema(
    {
        "update_id": pa.int64(),
        "exported_at": pa.timestamp("us"),
        "is_deleted": pa.bool_(),
    }
    | dict.fromkeys(ORDERS.columns, pa.string())
)
CORRECTION_SCHEMA = pa.schema(
    {"correction_id": pa.int64()}
    | dict.fromkeys(
        ["source_table", "record_identifier", "column_name", "corrected_value"],
        pa.string(),
    )
)

WHOLESALE_TYPES = {
    "customer": {"c_custkey": pa.int64(), "c_acctbal": pa.float64()},
    "supplier": {"s_suppkey": pa.int64()},
    "part": {"p_partkey": pa.int64()},
    "orders": {
        "o_orderkey": pa.int64(),
        "o_custkey": pa.int64(),
        "o_orderdate": pa.timestamp("us"),
    },
    "lineitem": dict.fromkeys(
        ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"], pa.int64()
    )
    | {"l_quantity": pa.float64(), "l_shipdate": pa.timestamp("us")},
}
WHOLESALE_POOLS = {
    pa.int64(): [None, *[0] * 6, *range(12)],
    pa.float64(): [None, float("nan"), -0.0, 0.0, -1.5, 17.0],
    pa.timestamp("us"): [
        None,
        datetime(1995, 4, 2, 2, 30),
        datetime(1995, 4, 2, 3, 15),
        datetime(1996, 1, 1),
    ],
}


def write_edge_case_data(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    """Write all input tables to ``output_dir``. If ``empty`` is set, write their schemas with no rows."""
    rng = random.Random(seed)
    tables = {
        f"raw_{name}": (_text_schema(spec), _rows(rng, spec, ROW_COUNTS[name]))
        for name, spec in TABLES.items()
    }
    tables["order_updates"] = (UPDATE_SCHEMA, _generate_updates(rng))
    tables["review_files"] = (FILE_SCHEMA, _generate_review_files(rng))
    tables["quality_rules"] = (RULE_SCHEMA, RULES)
    tables |= {
        name: (pa.schema(types), _generate_wholesale_rows(rng, name))
        for name, types in WHOLESALE_TYPES.items()
    }
    tables |= _generate_later_export(rng)
    tables["record_corrections"] = (
        CORRECTION_SCHEMA,
        _generate_corrections(rng, tables),
    )
    for name, (schema, rows) in tables.items():
        _write_table(output_dir, name, schema, [] if empty else rows)
    return str(output_dir)


def _write_table(output_dir: Path, name: str, schema: pa.Schema, rows: list) -> None:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        output_dir / f"{name}.parquet",
        row_group_size=100,
    )


def _text_schema(spec: TableSpec) -> pa.Schema:
    return pa.schema(dict.fromkeys(spec.columns, pa.string()))


def _rows(rng: random.Random, spec: TableSpec, count: int) -> list[tuple]:
    rows = [_generate_row(rng, spec) for _ in range(count)]
    rows += (
        rng.choices(rows, k=count // 10)
        + [rows[0]] * (count // 10)
        + [(None,) * len(spec.columns)] * 2
    )
    rng.shuffle(rows)
    return rows


def _generate_row(rng: random.Random, spec: TableSpec) -> tuple:
    timestamp = datetime(2023, 1, 1) + timedelta(days=rng.randrange(730))
    values = []
    for column, kind in spec.kinds.items():
        timestamp += timedelta(hours=rng.choice([-30, 0, *range(5, 200, 17)]))
        if rng.random() < 0.05:
            values.append(None)
        elif kind is ColumnKind.TEXT:
            values.append(_generate_text(rng, column))
        elif rng.random() < 0.1:
            values.append(rng.choice(EDGE_CASE_VALUES[kind]))
        else:
            valid_values = {
                ColumnKind.INT: rng.randint(1, 5),
                ColumnKind.NUMBER: rng.randrange(1, 40) * 2.5,
                ColumnKind.TIME: timestamp,
            }
            values.append(str(valid_values[kind]))
    return tuple(values)


def _generate_text(rng: random.Random, column: str) -> str:
    if column in ID_POOL_SIZES:
        return f"{column.removesuffix('_id')}{0 if rng.random() < 1 / 3 else rng.randrange(ID_POOL_SIZES[column])}"
    return rng.choice(
        next(pool for suffix, pool in TEXT_POOLS.items() if column.endswith(suffix))
    )


def _generate_updates(rng: random.Random) -> list[tuple]:
    updates = [
        (
            update_id,
            datetime(2025, 1, 1) + timedelta(hours=rng.randrange(80)),
            rng.random() < 0.2,
            *_generate_row(rng, ORDERS),
        )
        for update_id in range(-20, 200)
    ]
    updates += rng.choices(updates, k=30)
    rng.shuffle(updates)
    return updates


def _generate_later_export(rng: random.Random) -> dict[str, tuple]:
    rows_by_table = {
        name: _rows(rng, spec, ROW_COUNTS[name] // 2) for name, spec in TABLES.items()
    }
    bundled_specs = [
        spec for name, spec in TABLES.items() if name not in UNBUNDLED_TABLES
    ]
    columns = dict.fromkeys(column for spec in bundled_specs for column in spec.columns)
    bundled_rows = [
        (spec.name, *map(dict(zip(spec.columns, row, strict=True)).get, columns))
        for spec in bundled_specs
        for row in rows_by_table[spec.name]
    ]
    unbundled = {
        f"later_{name}": (_text_schema(TABLES[name]), rows_by_table[name])
        for name in UNBUNDLED_TABLES
    }
    return unbundled | {
        "later_bundle": (
            pa.schema(dict.fromkeys(["table_name", *columns], pa.string())),
            bundled_rows,
        )
    }


def _generate_corrections(rng: random.Random, tables: dict[str, tuple]) -> list[tuple]:
    corrections = []
    for correction_id in range(-20, 1_500):
        spec = TABLES[
            rng.choice(["products", "order_payments", "order_payments", "sellers"])
        ]
        key = rng.choice(tables[f"raw_{spec.name}"][1])[: len(spec.key)]
        column = rng.choice([*spec.columns, "Price"])
        value = rng.choice([None, "", "0", "n.d.", " 2 ", *"3456789"])
        corrections.append(
            (
                correction_id,
                spec.name,
                None if None in key else "-".join(key),
                column,
                value,
            )
        )
    corrections += rng.choices(corrections, k=100)
    rng.shuffle(corrections)
    return corrections


def _generate_review_files(rng: random.Random) -> list[tuple]:
    fragments = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "a", "NA", " ", "\\"]
    fuzzed_contents = [
        f"{HEADER}\n{''.join(rng.choices(fragments, k=rng.randrange(60)))}"
        for _ in range(60)
    ]
    contents = [*FILE_CONTENTS, *fuzzed_contents, FILE_CONTENTS[3]]
    return [
        (file_id, f"delivery_{file_id}.csv", content)
        for file_id, content in enumerate(contents, start=-4)
    ]


def _generate_wholesale_rows(rng: random.Random, name: str) -> list[tuple]:
    ids = rng.choices(range(12), k=200) if name == "lineitem" else range(10)
    _, *types = WHOLESALE_TYPES[name].values()
    return [
        (row_id, *(rng.choice(WHOLESALE_POOLS[dtype]) for dtype in types))
        for row_id in ids
    ]
