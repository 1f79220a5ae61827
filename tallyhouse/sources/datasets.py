"""Table collections and readers for exports stored as Parquet."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.model import ORDERS, TABLES

Tables = Mapping[str, DataFrame]

ORDER_UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("exported_at", TimestampNTZType()),
        StructField("is_deleted", BooleanType()),
        *ORDERS.staging_schema,
    ]
)

# Tables in the later export that are stored separately. The rest are combined in ``later_bundle``.
UNBUNDLED_TABLES = ("orders", "order_items", "order_reviews")


class LazyTables(Tables):
    """Mapping of names to tables, loaded on first access so a job only depends on the tables it reads."""

    def __init__(
        self, names: Iterable[str], loader: Callable[[str], DataFrame]
    ) -> None:
        self._names = tuple(names)
        self._open_table = cache(loader)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"there is no table {name}")
        return self._open_table(name)

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_staging(spark: SparkSession, data_dir: str) -> Tables:
    """Read the eight string-typed staging tables from ``raw_<table>.parquet``."""
    return LazyTables(
        TABLES,
        lambda name: read_table(
            spark, data_dir, f"raw_{name}", TABLES[name].staging_schema
        ),
    )


def read_later_export(spark: SparkSession, data_dir: str) -> Tables:
    """Read the eight string-typed tables of the export that follows the raw export."""

    def load_table(name: str) -> DataFrame:
        schema = TABLES[name].staging_schema
        if name in UNBUNDLED_TABLES:
            return read_table(spark, data_dir, f"later_{name}", schema)
        bundle_df = read_table(
            spark, data_dir, "later_bundle", schema.add("table_name", "string")
        )
        return bundle_df.where(f"table_name = '{name}'").drop("table_name")

    return LazyTables(TABLES, load_table)


def read_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order change records: an update ID, export timestamp, delete flag and the full updated row."""
    return read_table(spark, data_dir, "order_updates", ORDER_UPDATE_SCHEMA)
