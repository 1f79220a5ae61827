"""Session setup and memory management for the Python workers that process text."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

from tallyhouse.sources.shipping import ship_library

# Spark's default suits narrow rows. With whole documents, every task would hold several copies of a 64 MiB batch.
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 7 << 20

# malloc_trim is only available in glibc.
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size unless it is already configured."""
    ship_library(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, ARROW_BATCH_BYTES)


def release_memory() -> None:
    """Release this worker's freed memory to the operating system.

    Workers are reused across tasks, and the Arrow and NumPy allocators each retain freed memory. Without
    this call, peak usage from all earlier steps would count against the executor for its whole lifetime.
    """
    pa.default_memory_pool().release_unused()
    if _trim_heap is not None:
        _trim_heap(ctypes.c_size_t(0))
