"""Tests for atomic, idempotent table writes and shared scratch storage."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallyhouse.operators.frames import literal_table
from tallyhouse.session import map_in_parallel
from tallyhouse.sources.location import Location
from tallyhouse.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_folder,
    temporary_tables,
)
from tallyhouse.sources.stored import KeyedTable, Table
from tallyhouse.sources.views import register_views
from tallyhouse.sources.warehouse import ANALYTICS, CLEAN
from tests.compare import collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: literal_table(spark, rows, "key STRING, amount BIGINT")


def test_failed_write_leaves_table_unchanged(folder, pairs):
    table = Table(folder)
    table.replace(pairs(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            pairs(("b", 2)).selectExpr(
                "key", "bigint(raise_error('disk full')) AS amount"
            )
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert collect_sorted_rows(table.replace(pairs(("c", 3)))) == [("c", 3)]


def test_uncommitted_files_are_not_visible_to_readers(warehouse, pairs):
    table = warehouse.table(CLEAN, "half")
    with pytest.raises(KeyboardInterrupt), table.new_version() as version:
        pairs(("a", 1)).write.parquet(version.folder.path)
        raise KeyboardInterrupt
    assert "half" not in warehouse.read(CLEAN)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwriting_table_from_itself_retains_previous_version(folder, pairs):
    table = Table(folder)
    original_df = table.replace(pairs(("a", 1)))
    updated_df = table.replace(original_df.selectExpr("key", "amount + 1 AS amount"))
    assert (collect_sorted_rows(original_df), collect_sorted_rows(updated_df)) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert table.superseded() == [folder / "000001-full"]


def test_retried_append_is_idempotent(folder, pairs):
    table = Table(folder)
    for tag in ("batch_1", "batch_11", "batch_1"):
        table.append(pairs((tag, 1)), tag)
    assert collect_sorted_rows(table.read()) == [("batch_1", 1), ("batch_11", 1)]


def test_upsert_inserts_updates_and_deletes_rows(folder, pairs):
    table = KeyedTable(folder, ["key"], keep="amount > 0")
    table.replace(pairs(("kept", 1), ("deleted", 1), ("back", 1), (None, 1)))
    table.upsert(pairs(("deleted", 0), ("back", 0), (None, 2)))
    table.upsert(pairs(("back", 3), ("new", 3)))
    assert collect_sorted_rows(table.read()) == [
        ("back", 3),
        ("kept", 1),
        ("new", 3),
        (None, 2),
    ]
    assert collect_sorted_rows(table.changes(after=2)) == [("back", 3), ("new", 3)]
    assert collect_sorted_rows(table.changes(after=3)) == []
    assert table.changes(after=0) is None


def test_layer_read_returns_only_current_rows_of_keyed_table(warehouse, pairs):
    table = warehouse.keyed_table(CLEAN, "balances", ["key"], keep="amount > 0")
    table.upsert(pairs(("a", 1), ("b", 1)))
    table.upsert(pairs(("a", 2), ("b", 0)))
    assert collect_sorted_rows(warehouse.read(CLEAN)["balances"]) == [("a", 2)]


def test_accumulate_is_idempotent_across_retries_and_compaction(folder, pairs):
    table = KeyedTable(folder, ["key"])
    for batch_id in (1, 2, 2, 3, 3, 1, 4):
        table.accumulate(
            pairs((None, batch_id), ("unpriced", None), (f"only_{batch_id}", 1)),
            f"batch_{batch_id}",
        )
        if batch_id == 3:
            table.compact()
    assert len(table.current()) == 2
    assert collect_sorted_rows(table.read()) == [
        *((f"only_{batch_id}", 1) for batch_id in (1, 2, 3, 4)),
        ("unpriced", None),
        (None, 10),
    ]


def test_compaction_is_transparent_to_readers(warehouse, pairs):
    keyed = warehouse.keyed_table(CLEAN, "keyed", ["key"])
    append_only = warehouse.table(CLEAN, "growing")
    for amount in (1, 2, 3):
        keyed.upsert(pairs(("a", amount)))
        append_only.append(pairs(("a", amount)))
    warehouse.compact()
    assert [
        (version.number, version.is_full)
        for version in keyed.current() + append_only.current()
    ] == [(3, True)] * 2
    assert (
        collect_sorted_rows(keyed.read()),
        collect_sorted_rows(keyed.changes(after=1)),
    ) == ([("a", 3)], [("a", 2), ("a", 3)])
    assert collect_sorted_rows(append_only.read()) == [("a", 1), ("a", 2), ("a", 3)]
    assert len(warehouse.superseded()) == 6


def test_append_does_not_list_version_directories(folder, pairs, monkeypatch):
    monkeypatch.delattr(Location, "names")
    table = Table(folder)
    for batch_id in (*range(9), 2):
        table.append(pairs(("a", batch_id)), f"batch_{batch_id}")
    assert collect_sorted_rows(table.read()) == [
        ("a", batch_id) for batch_id in range(9)
    ]


def test_concurrent_write_fails_without_overwriting_first_commit(folder, pairs):
    table = Table(folder)
    with pytest.raises(OSError, match="cannot rename"), table.new_version():
        table.append(pairs(("a", 1)))
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_reregistered_view_reads_latest_version(spark, warehouse, pairs):
    warehouse.table(ANALYTICS, "growing").append(pairs(("a", 1)))
    for amount in (1, 2):
        warehouse.table(ANALYTICS, "v_sums").replace(pairs(("a", amount)))
        assert register_views(warehouse, prefix="shop_") == ["shop_analytics.v_sums"]
        assert collect_sorted_rows(spark.table("shop_analytics.v_sums")) == [
            ("a", amount)
        ]


def test_materialize_writes_to_shared_checkpoint_dir(spark, pairs):
    (file,) = materialize(pairs(("a", 1)), "test").inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING) in file


def test_failed_run_cleans_up_only_its_own_temporary_tables(spark, pairs):
    existing_df = materialize(pairs(("a", 1)), "test")
    with pytest.raises(InterruptedError), temporary_tables(spark):
        (temp_df,) = map_in_parallel(
            spark, lambda df: materialize(df, "test"), [existing_df]
        )
        (file,) = temp_df.inputFiles()
        assert Location(spark, file).exists()
        raise InterruptedError
    assert not Location(spark, file).exists()
    assert collect_sorted_rows(materialize(existing_df, "test")) == [("a", 1)]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_parallel_jobs_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_in_parallel(spark, lambda divisor: results.append(6 // divisor), [0, 1, 2])
    assert sorted(results) == [3, 6]


def test_stored_ids_are_compressed(spark, folder, tmp_path):
    ids = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS key")
    assert collect_sorted_rows(Table(folder).replace(ids)) == collect_sorted_rows(ids)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 0.6 * 32 * 20_000
    )
