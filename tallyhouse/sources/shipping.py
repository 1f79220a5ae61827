"""Distribute this package to the cluster's Python workers."""

from __future__ import annotations

import io
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from tallyhouse.sources.scratch import new_scratch_folder

PACKAGE = Path(__file__).parents[1]
ARCHIVE_NAME = "tallyhouse-shipped.zip"

_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors, once per application. Call this before running Python code on them.

    Does nothing if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if not PACKAGE.is_dir() or any(
            name.endswith(ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in PACKAGE.rglob("*.py"):
                archive.writestr(
                    module.relative_to(PACKAGE.parent).as_posix(), module.read_bytes()
                )
        target = new_scratch_folder(spark, "code") / ARCHIVE_NAME
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.uri)
