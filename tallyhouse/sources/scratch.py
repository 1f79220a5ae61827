"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import session_settings
from tallyhouse.sources.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Set by ``temporary_tables``. Stored in the session config so every thread that submits jobs can see it.
RUN_FOLDER_SETTING = "spark.tallyhouse.runFolder"


def new_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """A new, unused location under the folder that the cluster names in ``spark.checkpoint.dir``."""
    return (
        Location(spark, _get_checkpoint_dir(spark))
        / f"tallyhouse-{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Write the tables the session materializes in this context to a temporary folder, deleted on exit.

    Results must be saved or collected before the context exits.
    """
    with (
        Location(spark, _get_checkpoint_dir(spark)).temporary_folder(
            "tallyhouse-run"
        ) as folder,
        session_settings(spark, {RUN_FOLDER_SETTING: folder.path}),
    ):
        yield


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once by writing it to Parquet and reading it back.

    This truncates lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    path = _new_table_folder(spark, purpose).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def briefly_stored(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` as uncompressed Parquet in a temporary folder that is deleted on exit."""
    spark = rows.sparkSession
    with Location(spark, _get_checkpoint_dir(spark)).temporary_folder(
        f"tallyhouse-{purpose}"
    ) as folder:
        path = (folder / "rows").path
        rows.write.parquet(path, compression="none")
        yield spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, bucket_key: str, purpose: str) -> DataFrame:
    """Materialize ``rows`` bucketed and sorted by ``bucket_key``, so joins on it only shuffle the other side."""
    spark = rows.sparkSession
    table_name = f"tallyhouse_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        rows.repartition(num_buckets, bucket_key)
        .write.bucketBy(num_buckets, bucket_key)
        .sortBy(bucket_key)
    )
    writer.saveAsTable(
        table_name, "parquet", path=_new_table_folder(spark, purpose).uri
    )
    # Bucketing requires a catalog table. After the drop, the DataFrame keeps the bucket spec and the files remain.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _new_table_folder(spark: SparkSession, purpose: str) -> Location:
    run_folder = spark.conf.get(RUN_FOLDER_SETTING, None)
    return (
        Location(spark, run_folder) / f"{purpose}-{uuid.uuid4().hex}"
        if run_folder
        else new_scratch_folder(spark, purpose)
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()
