"""Test helpers for building small inputs, inspecting query plans and running queries concurrently."""

from __future__ import annotations

import io
import random
import re
from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import redirect_stdout, suppress
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyhouse.model import TABLES
from tallyhouse.operators.frames import literal_table
from tallyhouse.operators.joins import HOT_KEY_ROWS_SETTING
from tallyhouse.sources.datasets import LazyTables, Tables

# Exercise the large-scale code paths on small data: disable auto-broadcast and treat keys with 4+ rows as hot.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "8k",
    HOT_KEY_ROWS_SETTING: "3",
}

CONCURRENT_CHECKS = 6


def make_raw_table(
    spark: SparkSession, name: str, *rows: Mapping[str, str | None]
) -> DataFrame:
    """Build a staging table from partial rows, filling omitted columns with null."""
    spec = TABLES[name]
    assert all(column in spec.columns for row in rows for column in row)
    return literal_table(
        spark, [map(row.get, spec.columns) for row in rows], spec.staging_schema.toDDL()
    )


def make_staging_tables(
    spark: SparkSession, **tables: list[Mapping[str, str | None]]
) -> Tables:
    """Return all staging tables. Each is empty unless rows are provided for it."""
    return LazyTables(
        TABLES, lambda name: make_raw_table(spark, name, *tables.get(name, []))
    )


def random_hex(seed: object, length: int) -> str:
    """Generate a seeded random hex string that shuffle compression cannot shrink."""
    return random.Random(str(seed)).randbytes(length // 2).hex()


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and sum its shuffle file sizes, polling while it runs because Spark deletes the files after use."""
    local_dir = Path(spark.conf.get("spark.local.dir"))
    existing_files = set(local_dir.rglob("shuffle_*.data"))
    sizes = {}
    done = None
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while not done:
            done, _ = wait([future], timeout=0.02)
            for file in set(local_dir.rglob("shuffle_*.data")) - existing_files:
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
    future.result()
    return sum(sizes.values())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_parquet_scans(job: Callable[[], object]) -> Counter[str]:
    """Run a job and count the Parquet scans in its write plans by directory, excluding footer-only reads."""
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        job()
    plans = [get_query_plan(call.args[0]._df) for call in write_spy.call_args_list]
    nodes = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if "PushedAggregation: [COUNT" not in node
    ]
    return Counter(
        path
        for node in nodes
        for path in re.findall(r"Location: .*\[file:(.*)\]", node)
    )


def check_selected_names(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` concurrently for the ``name`` parameter of every selected test in the requesting class.

    Small queries leave most cores idle when run serially. Each test reports its own outcome by calling
    ``result`` on its future.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    with ThreadPoolExecutor(CONCURRENT_CHECKS) as pool:
        return {name: pool.submit(check, name) for name in names}
