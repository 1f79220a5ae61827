"""Ingest delivered review files into staging as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.records import count_nulls, count_chars
from tallyhouse.model import ORDER_REVIEWS
from tallyhouse.sources.deliveries import ParsedDeliveries, parse_deliveries
from tallyhouse.sources.location import Location
from tallyhouse.sources.warehouse import QUALITY, STAGING, Warehouse
from tallyhouse.streaming.running import (
    ANY_FILE_AGE,
    with_cached_batch,
    get_batch_files,
    start,
)

BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
RECORD_SCHEMA = ", ".join(
    ["file_id BIGINT", *(f"{column} STRING" for column in ORDER_REVIEWS.columns)]
)

# The file ID is the numeric suffix of the file name, as in follow_up_000017.csv, or null if there is none.
FILE_ID = r"try_cast(regexp_extract(path, r'[/_](-?[0-9]+)[.]csv\z') AS BIGINT)"


def watch_deliveries(source_dir: Location, files_per_batch: int = 10_000) -> DataFrame:
    """Stream a directory's small CSV files as rows of ``path`` and ``content``, regardless of file age."""
    reader = source_dir.spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    files = reader.options(
        **ANY_FILE_AGE, pathGlobFilter="*.csv", maxFilesPerTrigger=files_per_batch
    ).load(source_dir.path)
    return files.select(
        *alias_columns(path="_metadata.file_path", content="CAST(content AS STRING)")
    )


class ReviewIngest:
    """Appends each file's records to staging exactly once and writes malformed input to a rejects table."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.records = warehouse.table(STAGING, "delivered_reviews")
        self.rejects = warehouse.table(QUALITY, "rejected_deliveries")

    def start(
        self, files: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting a stream from ``watch_deliveries``."""

        def write_batch(batch: DataFrame, tag: str) -> None:
            with_cached_batch(self._store)(
                parse_deliveries(
                    self._with_empty_files(batch, tag), ORDER_REVIEWS
                ).rows,
                tag,
            )

        return start(
            files,
            "review_ingest",
            self.warehouse,
            with_cached_batch(write_batch),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the number of records, null values and characters loaded from each file."""
        agg_exprs = alias_columns(
            loaded_records="count(*)",
            null_cells=f"sum({count_nulls(ORDER_REVIEWS.columns)})",
            text_chars=f"sum({count_chars(ORDER_REVIEWS.columns)})",
        )
        return (
            self.records.read_or_empty(RECORD_SCHEMA).groupBy("file_id").agg(*agg_exprs)
        )

    def _with_empty_files(self, batch: DataFrame, tag: str) -> DataFrame:
        """Add a row for each zero-byte file so it can be rejected. Spark lists these files but yields no rows for them."""
        normalized_path = alias_columns(path="regexp_replace(path, ':/+', ':/')")
        empty_files = (
            get_batch_files(self.warehouse, tag)
            .select(normalized_path)
            .subtract(batch.select(normalized_path))
        )
        return batch.union(empty_files.selectExpr("path", "''")).select(
            "content", *alias_columns(file_id=FILE_ID)
        )

    def _store(self, parsed_df: DataFrame, tag: str) -> None:
        """Append records and rejects, rebalancing to avoid writing many small files."""
        deliveries = ParsedDeliveries(parsed_df, ORDER_REVIEWS)
        self.records.append(deliveries.records.hint("rebalance"), tag)
        self.rejects.append(deliveries.rejects.hint("rebalance"), tag)
