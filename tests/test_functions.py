"""Tests for number and timestamp parsing, calendar arithmetic and CSV parsing."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.functions.calendar import month_label, month_of, seconds_between
from tallyhouse.functions.csv_syntax import parse_fields, split_records
from tallyhouse.functions.expressions import mean
from tallyhouse.functions.parsing import parse_value
from tallyhouse.model import ColumnKind
from tallyhouse.operators.frames import literal_table

# The unparseable values are synthetic test data.
PARSE_CASES = {
    ColumnKind.INT: {
        "7": 7,
        " 007 ": 7,
        "-999999999": -999_999_999,
        **dict.fromkeys(["", "+7", "7.0", "1000000000", "7\n", "\t7", "\u0663", None]),
    },
    ColumnKind.NUMBER: {
        "58.9": Decimal("58.90"),
        " 0.005": Decimal("0.01"),
        "-0.015": Decimal("-0.02"),
        "0." + "4" * 60: Decimal("0.44"),
        "999999999999.995": Decimal("1000000000000.00"),
        **dict.fromkeys(["", "12,50", "1e3", ".5", "5.", "NaN", "1234567890123", None]),
    },
    ColumnKind.TIME: {
        "2024-02-29": datetime(2024, 2, 29),
        " 2023-03-12 02:30:00 ": datetime(2023, 3, 12, 2, 30),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            [
                "2023-02-29",
                "0000-01-01",
                "2023-01-01 24:00:00",
                "2023-1-5",
                "2023-01-05T10:00:00",
                None,
            ]
        ),
    },
}


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_parse_value_enforces_strict_formats(spark, kind):
    texts_df = literal_table(
        spark, [[text] for text in PARSE_CASES[kind]], "text STRING"
    )
    assert (
        dict(texts_df.selectExpr("text", parse_value("text", kind)).collect())
        == PARSE_CASES[kind]
    )


def test_calendar_functions_ignore_session_time_zone_dst(spark):
    dst_interval = [(datetime(2023, 3, 12, 1), datetime(2023, 3, 12, 4))]
    timestamps_df = literal_table(
        spark, dst_interval, "start TIMESTAMP_NTZ, end TIMESTAMP_NTZ"
    )
    result_df = timestamps_df.selectExpr(
        seconds_between("start", "end"), month_of("start"), month_label("start")
    )
    assert tuple(result_df.first()) == (3 * 3600, date(2023, 3, 1), "2023-03")


def test_mean_of_amounts_is_not_rounded(spark):
    amounts_df = literal_table(
        spark,
        [[Decimal("0.01")], [Decimal(0)], [Decimal(0)], [None]],
        "amount DECIMAL(18, 2)",
    )
    assert amounts_df.selectExpr(mean("amount")).first()[0] == pytest.approx(
        0.01 / 3, rel=1e-15
    )


def test_csv_parsing_round_trips_csv_writer_output(spark):
    rng, records_by_content = random.Random(3), {}
    for _ in range(200):
        records = [
            ["".join(rng.choices('a ,"\\\r\n', k=rng.randrange(5))) for _ in range(3)]
            for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(records)
        records_by_content[buffer.getvalue()] = records
    parse_expr = (
        f"transform({split_records('content')}, record -> {parse_fields('record')})"
    )
    contents_df = literal_table(
        spark, [[content] for content in records_by_content], "content STRING"
    )
    assert (
        dict(contents_df.selectExpr("content", parse_expr).collect())
        == records_by_content
    )
