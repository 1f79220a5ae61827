"""Python workers return freed memory to the OS, and indexing a shard has low peak memory usage."""

from __future__ import annotations

import platform
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import workers
from tallyhouse.llm.bm25 import Bm25Index
from tests.llm.support import random_text


def resident_mb() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only the GNU C library can trim its heap"
)
def test_release_memory_trims_fragmented_heap():
    arrays = [np.ones(8000) for _ in range(2000)]
    arrays = arrays[49::50]
    before = resident_mb()
    workers.release_memory()
    assert resident_mb() < before - 80


def test_bm25_index_peak_memory_per_word_is_bounded():
    texts = pa.array([f"{random_text(seed % 50, 60)} " * 10 for seed in range(2000)])
    tracemalloc.start()
    try:
        Bm25Index(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 22 * 600 * len(texts)
