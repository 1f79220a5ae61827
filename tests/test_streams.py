"""Tests that each streaming job matches the batch result when it crashes after a micro-batch write and restarts."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.model import ORDER_REVIEWS
from tallyhouse.session import session_settings
from tallyhouse.sources.datasets import read_order_updates, read_staging, read_table
from tallyhouse.sources.deliveries import parse_deliveries
from tallyhouse.streaming.items import DailySales, QualityMonitor
from tallyhouse.streaming.orders import OrderStatusTracker
from tallyhouse.streaming.payments import PaymentMatcher, PaymentRouter
from tallyhouse.streaming.reviews import ReviewIngest, watch_deliveries
from tallyhouse.streaming.running import watch_parquet
from tests.compare import assert_matches_specification, collect_sorted_rows

SPECIFICATIONS = {
    QualityMonitor: "item_rule_results",
    DailySales: "daily_sales",
    OrderStatusTracker: "latest_order_status",
    PaymentRouter: "payment_routes",
    PaymentMatcher: "unmatched_orders",
    ReviewIngest: "loaded_review_files",
}


@contextmanager
def crash_after_storing():
    """Inject a worst-case failure: after a micro-batch is written but before it is committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_foreach_batch(writer, write_and_fail)

    with pytest.MonkeyPatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        yield


def backdate(files: Iterable[Path]) -> None:
    """Set file timestamps to 30 days ago to simulate a backfill copied with its modification times preserved."""
    a_month_ago = time.time() - 30 * 24 * 3600
    for file in files:
        os.utime(file, (a_month_ago, a_month_ago))


@pytest.fixture
def staging(spark, awkward_dir):
    return read_staging(spark, awkward_dir)


@pytest.fixture
def stream_in(spark, folder, tmp_path):
    """Yield a function that streams tables in two halves. The second is backdated and replayed after a crash."""

    def run_stream(start_query: Callable, *tables: DataFrame) -> None:
        sources = {folder / f"inbox_{index}": df for index, df in enumerate(tables)}

        def write_half(half: int) -> None:
            for input_dir, df in sources.items():
                df.where(f"_metadata.row_index % 2 = {half}").write.mode(
                    "append"
                ).parquet(input_dir.path)

        def process_available_files() -> None:
            start_query(
                *(
                    watch_parquet(input_dir, df.schema)
                    for input_dir, df in sources.items()
                )
            ).awaitTermination()

        write_half(0)
        process_available_files()
        first_half_files = set(tmp_path.glob("inbox_*/*.parquet"))
        write_half(1)
        backdate(set(tmp_path.glob("inbox_*/*.parquet")) - first_half_files)
        with crash_after_storing():
            process_available_files()
        process_available_files()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_stream


@pytest.mark.parametrize("job", SPECIFICATIONS)
def test_results_are_readable_before_first_batch(warehouse, empty_dir, job):
    assert_matches_specification(job(warehouse).read(), SPECIFICATIONS[job], empty_dir)


@pytest.mark.parametrize("job", [QualityMonitor, DailySales])
def test_item_streams_match_batch_result(
    stream_in, staging, awkward_dir, warehouse, job
):
    stream_in(
        lambda items: job(warehouse).start(items, staging), staging["order_items"]
    )
    assert_matches_specification(
        job(warehouse).read(), SPECIFICATIONS[job], awkward_dir
    )


def test_order_status_matches_batch_result(spark, stream_in, awkward_dir, warehouse):
    tracker = OrderStatusTracker(warehouse)
    stream_in(tracker.start, read_order_updates(spark, awkward_dir))
    assert_matches_specification(
        tracker.read(), SPECIFICATIONS[OrderStatusTracker], awkward_dir
    )


def test_payment_routing_matches_batch_result(
    stream_in, staging, awkward_dir, warehouse
):
    router = PaymentRouter(warehouse)
    stream_in(router.start, staging["order_payments"])
    assert_matches_specification(
        router.read(), SPECIFICATIONS[PaymentRouter], awkward_dir
    )


def test_payment_matching_matches_batch_result(
    stream_in, staging, awkward_dir, warehouse
):
    matcher = PaymentMatcher(warehouse)
    stream_in(matcher.start, staging["orders"], staging["order_payments"])
    assert_matches_specification(
        matcher.read(), SPECIFICATIONS[PaymentMatcher], awkward_dir
    )


def test_review_ingestion_matches_batch_result(spark, awkward_dir, folder, warehouse):
    files = read_table(spark, awkward_dir, "review_files")
    input_dir = folder / "inbox"
    ingest = ReviewIngest(warehouse)
    for file in files.collect():
        (input_dir / file.file_name).write_text(file.content)
    with crash_after_storing():
        ingest.start(watch_deliveries(input_dir, files_per_batch=40)).awaitTermination()
    ingest.start(watch_deliveries(input_dir, files_per_batch=40)).awaitTermination()

    assert_matches_specification(
        ingest.read(), SPECIFICATIONS[ReviewIngest], awkward_dir
    )
    assert collect_sorted_rows(ingest.rejects.read()) == collect_sorted_rows(
        parse_deliveries(files, ORDER_REVIEWS).rejects
    )


def test_backdated_and_empty_files_are_processed_after_restart(
    folder, tmp_path, warehouse
):
    input_dir = folder / "in box"
    ingest = ReviewIngest(warehouse)
    content = f"{','.join(ORDER_REVIEWS.columns)}\nr,o,5\n"
    (input_dir / "new_1.csv").write_text(content)
    with session_settings(
        warehouse.spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    ):
        ingest.start(watch_deliveries(input_dir)).awaitTermination()
        for name, text in {
            "old_2.csv": "",
            "old_3.csv": content,
            "old_4.csv": "",
        }.items():
            (input_dir / name).write_text(text)
        backdate(tmp_path.glob("in box/old_*.csv"))
        ingest.start(watch_deliveries(input_dir, files_per_batch=1)).awaitTermination()
    assert collect_sorted_rows(ingest.read().select("file_id", "loaded_records")) == [
        (1, 1),
        (3, 1),
    ]
    assert collect_sorted_rows(ingest.rejects.read().select("file_id", "problem")) == [
        (2, "wrong_header"),
        (4, "wrong_header"),
    ]
