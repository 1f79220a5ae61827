"""Helpers for checkpointed streaming queries whose results persist across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.location import Location
from tallyhouse.sources.stored import KeyedTable
from tallyhouse.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, str], None]

# By default Spark ignores files more than a week older than the newest it has seen, which would skip backfills.
ANY_FILE_AGE = {"maxFileAge": "365000d"}


def watch_parquet(
    source_dir: Location, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a directory's Parquet files in bounded micro-batches, regardless of file age."""
    reader = source_dir.spark.readStream.schema(schema).options(
        **ANY_FILE_AGE, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(source_dir.path)


def start(
    stream: DataFrame,
    name: str,
    warehouse: Warehouse,
    write_batch: BatchWriter,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch, tag)`` for each micro-batch of new or updated rows.

    The checkpoint is stored in the warehouse alongside the results. A batch replayed after a failure
    reuses its tag, and table writes are idempotent per tag, so each batch takes effect exactly once.
    With a ``trigger_interval`` such as "1 minute", the query keeps running. Without one, it processes
    all available data and stops.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", _checkpoint_location(warehouse, name).path
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda batch, batch_id: write_batch(batch, f"{name}_{batch_id}")
    ).start()


def get_batch_files(warehouse: Warehouse, tag: str) -> DataFrame:
    """Read the ``path`` of each file in a batch from the checkpoint's source log. Assumes a single-source stream."""
    name, _, batch_id = tag.rpartition("_")
    log_dir = _checkpoint_location(warehouse, name) / "sources" / "0"
    log_file = (
        log_dir / batch_id
        if (log_dir / batch_id).exists()
        else log_dir / f"{batch_id}.compact"
    )
    entries = warehouse.spark.read.json(log_file.path, "path STRING, batchId BIGINT")
    return entries.where(f"batchId = {batch_id}").select("path")


def _checkpoint_location(warehouse: Warehouse, name: str) -> Location:
    return warehouse.root / "streams" / name


def with_cached_batch(write_batch: BatchWriter) -> BatchWriter:
    """Wrap a writer that reads its batch several times, caching the batch so it is computed only once."""

    def write_cached_batch(batch: DataFrame, tag: str) -> None:
        try:
            _compute(batch.persist())
            write_batch(batch, tag)
        finally:
            batch.unpersist()

    return write_cached_batch


def make_upsert_writer(table: KeyedTable) -> BatchWriter:
    """Return a batch writer that upserts the updated rows of a streaming aggregation into ``table``."""
    return lambda batch, tag: (
        _compute(batch) if table.has_applied(tag) else table.upsert(batch, tag)
    )


def _compute(batch: DataFrame) -> None:
    """Evaluate the whole batch. Spark needs this to commit streaming state, even when there is nothing to write."""
    batch.write.format("noop").mode("append").save()


def with_key_counts(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Union the stream with one cumulative count row for each key in a batch.

    The count is a streaming aggregation: unlike ``dropDuplicates``, it partially aggregates hot keys
    before the shuffle and also gives the number of duplicates. Split the resulting batches with
    ``get_data_rows`` and ``get_key_counts``.
    """
    return union_all(
        [
            stream,
            stream.groupBy(*key_columns).agg(*alias_columns(_rows_ever="count(*)")),
        ]
    )


def get_data_rows(batch: DataFrame) -> DataFrame:
    """Return the data rows of a ``with_key_counts`` batch, excluding the count rows."""
    return batch.where("_rows_ever IS NULL").drop("_rows_ever")


def get_key_counts(batch: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each key's row count in this batch (``rows_now``) and in earlier batches (``rows_before``)."""
    count_expr = "count_if(_rows_ever IS NULL)"
    return batch.groupBy(*key_columns).agg(
        *alias_columns(
            rows_now=count_expr, rows_before=f"max(_rows_ever) - {count_expr}"
        )
    )
