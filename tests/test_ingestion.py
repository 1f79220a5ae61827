"""Tests for ingesting CSV exports. The malformed files are synthetic test data."""

from __future__ import annotations

import csv
import gzip
import random
from collections import Counter

import pytest

from tallyhouse.functions.csv_syntax import NULL_TOKENS
from tallyhouse.model import ORDER_REVIEWS, SELLERS, TABLES
from tallyhouse.operators.frames import literal_table
from tallyhouse.plans.stages import load_staging
from tallyhouse.session import session_settings
from tallyhouse.sources.csv_files import read_export, write_csv
from tallyhouse.sources.csv_stitching import MAX_RECORD_BYTES
from tallyhouse.sources.datasets import read_staging
from tallyhouse.sources.deliveries import parse_deliveries
from tallyhouse.sources.warehouse import LAYERS, QUALITY, STAGING
from tests.compare import collect_sorted_rows
from tests.support import measure_shuffle_bytes

HEADER = ",".join(SELLERS.columns)

FILES = {
    "plain": (
        f"{HEADER}\ns,01409, a\\b ,NA\n,,,\n",
        [("s", "01409", " a\\b ", None), (None, None, None, None)],
    ),
    "marked": (
        f'\ufeff{HEADER}\r\n\r\ns,"N/A","say ""hi""",na',
        [("s", None, 'say "hi"', "na")],
    ),
    "short": (
        f"{HEADER}\ns,1\n#t\n",
        [("#t", None, None, None), ("s", "1", None, None)],
    ),
    "breaks in LF": (
        f'{HEADER}\ns,"a\r\nb","c\nd","e\rf"\n',
        [("s", "a\r\nb", "c\nd", "e\rf")],
    ),
    "breaks in CRLF": (
        f'{HEADER}\r\ns,"a\r\nb","c\n\nd",SP\r\n',
        [("s", "a\r\nb", "c\n\nd", "SP")],
    ),
    "CRLF header": (
        f'{HEADER}\r\na,,"x\ny",SP\nb,,,NA\n',
        [("a", None, "x\ny", "SP"), ("b", None, None, None)],
    ),
    "LF header": (
        f'{HEADER}\na,,"x\ny",SP\r\nb,,,NA\r\n',
        [("a", None, "x\ny", "SP"), ("b", None, None, None)],
    ),
    "text after a quote": (
        f'{HEADER}\ns,,"big" town,a\rb\n',
        [("s", None, "big town", "a\rb")],
    ),
    "the same among breaks": (
        f'{HEADER}\ns,"\n","big" town,a\rb\n',
        [("s", "\n", "big town", "a\rb")],
    ),
    "late header": (f"{'\n' * 200}{HEADER}\ns,1\n", [("s", "1", None, None)]),
    "header as data": (f"{HEADER}\n{HEADER}\n", [tuple(SELLERS.columns)]),
    "only a header": (HEADER, []),
    "empty": ("", []),
}


@pytest.fixture(params=["128m", "31b"], ids=["one block", "many blocks"])
def any_block_size(request, spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


@pytest.mark.parametrize("case", FILES)
def test_read_export_preserves_field_values(folder, case, any_block_size):
    content, expected = FILES[case]
    (folder / "sellers.csv").write_text(content)
    export = read_export(folder / "sellers.csv", SELLERS)
    assert (export.record_count, collect_sorted_rows(export.rows)) == (
        len(expected),
        expected,
    )


@pytest.mark.parametrize("content", ["", "\n", ",".join(ORDER_REVIEWS.columns)])
def test_reads_empty_export_with_free_text_columns(folder, content):
    (folder / "reviews.csv").write_text(content)
    export = read_export(folder / "reviews.csv", ORDER_REVIEWS)
    assert (export.record_count, export.rows.collect()) == (0, [])


def test_reads_directory_with_mixed_csv_layouts(folder):
    for case, (content, _) in FILES.items():
        (folder / f"{case}.csv").write_text(content)
    expected = [row for _, rows in FILES.values() for row in rows]
    export = read_export(folder, SELLERS)
    assert (export.record_count, Counter(collect_sorted_rows(export.rows))) == (
        len(expected),
        Counter(expected),
    )


@pytest.mark.parametrize("line_breaks", [[], ["\n", "\r", "\r\n"]])
def test_random_text_round_trips_through_write_csv_and_stdlib_writer(
    spark, folder, tmp_path, line_breaks
):
    rng, fragments = random.Random(1), [
        *'"",\\a \t#\x00\x1a\x85\u2028\ufeff\U0001f600',
        *line_breaks,
    ]
    rows = [
        tuple(
            "".join(rng.choices(fragments, k=rng.randrange(4))) or None
            for _ in range(4)
        )
        for _ in range(3_000)
    ]
    write_csv(
        literal_table(spark, rows, SELLERS.staging_schema.toDDL()), folder / "ours.csv"
    )
    with open(tmp_path / "theirs.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([SELLERS.columns, *rows])
    for name in ("ours.csv", "theirs.csv"):
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
            export = read_export(folder / name, SELLERS)
            assert (export.record_count, Counter(collect_sorted_rows(export.rows))) == (
                len(rows),
                Counter(rows),
            )


def test_parsed_records_are_independent_of_block_size(spark, folder):
    rng = random.Random(2)
    fragments = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "a", "\\"]
    content = f'{HEADER}\n"a field over many blocks{"\n," * 300}"\n{"".join(rng.choices(fragments, k=3_000))}a"'
    (folder / "sellers.csv").write_text(content)
    expected = parse_deliveries(
        literal_table(spark, [(1, content)], "file_id BIGINT, content STRING"), SELLERS
    )
    for block_size in ("97b", "1m"):
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_size}):
            export = read_export(folder / "sellers.csv", SELLERS)
            assert collect_sorted_rows(export.rows) == collect_sorted_rows(
                expected.records.drop("file_id")
            )
            assert collect_sorted_rows(
                export.rejects.select("record")
            ) == collect_sorted_rows(expected.rejects.select("rejected_text"))


def test_header_mismatch_in_multiline_csv_raises(folder, any_block_size):
    (folder / "sellers.csv").write_text('id,zip,city,state\ns,1,"a\nb",SP\n')
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_export(folder / "sellers.csv", SELLERS).rows.collect()


@pytest.mark.parametrize("city", ["porto, sul", "porto\nsul"])
@pytest.mark.parametrize(
    ("name", "pack"), [("sellers.csv", bytes), ("sellers.csv.gz", gzip.compress)]
)
def test_large_file_is_parsed_across_partitions(
    spark, folder, tmp_path, city, name, pack
):
    records = "".join(f'\n{seller_id},01409,"{city}",SP' for seller_id in range(12_000))
    (tmp_path / name).write_bytes(pack((HEADER + records).encode()))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40k"}):
        df = read_export(folder / name, SELLERS).rows.selectExpr(
            "seller_city", "spark_partition_id() AS task"
        )
        task_counts = df.groupBy("seller_city", "task").count().collect()
    assert {row.seller_city for row in task_counts} == {city}
    assert (
        sum(row["count"] for row in task_counts) == 12_000
        and max(row["count"] for row in task_counts) < 3_000
    )


@pytest.mark.parametrize("city", ["porto, sul", "porto\nsul"])
def test_compressed_export_is_small_and_loads_without_shuffling_records(
    spark, folder, tmp_path, city
):
    columns = ["md5(string(id))", "'01409'", f"'{city}'", "'SP'"]
    sellers_df = (
        spark.range(30_000, numPartitions=1).selectExpr(*columns).toDF(*SELLERS.columns)
    )
    write_csv(sellers_df, folder / "sellers.csv", packed=True)
    sizes = [file.stat().st_size for file in (tmp_path / "sellers.csv").glob("*.gz")]
    assert len(sizes) == 2 and sum(sizes) < 30_000 * 25

    export = read_export(folder / "sellers.csv", SELLERS)
    loaded_rows = []
    assert (
        measure_shuffle_bytes(spark, lambda: loaded_rows.extend(export.rows.collect()))
        < 10_000
    )
    assert export.record_count == 30_000 and sorted(loaded_rows) == sorted(
        sellers_df.collect()
    )


def test_unclosed_quote_at_eof_reports_count_mismatch(
    folder, warehouse, any_block_size
):
    (folder / "sellers.csv").write_text(
        f'{HEADER}\ngood,1,porto,SP\nbad,1,"porto,SP\n' + "lost,1,porto,SP\n" * 9
    )
    assert ("sellers", 2, 1, "MISMATCH") in collect_sorted_rows(
        load_staging(folder.path, warehouse).rows
    )
    (reject,) = warehouse.read(QUALITY)["rejected_records"].collect()
    assert (reject.problem, reject.record.count("lost")) == ("unclosed_quote", 9)


@pytest.mark.parametrize("block_size", ["3m", "128m"])
def test_oversized_record_from_stray_quotes_is_rejected(spark, folder, block_size):
    oversized_field = ("x" * 1023 + "\n") * (MAX_RECORD_BYTES // 700)
    (folder / "sellers.csv").write_text(f'{HEADER}\na,"{oversized_field}"\nb,1\n')
    settings = {
        "spark.sql.files.maxPartitionBytes": block_size,
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(spark, settings):
        export = read_export(folder / "sellers.csv", SELLERS)
        assert (export.record_count, collect_sorted_rows(export.rows)) == (
            2,
            [("b", "1", None, None)],
        )
        assert collect_sorted_rows(export.rejects) == [("too_long", None)]


def test_exported_tables_round_trip_except_for_null_tokens(
    spark, awkward_dir, folder, warehouse
):
    raw_tables = read_staging(spark, awkward_dir)
    for name in TABLES:
        write_csv(raw_tables[name].repartition(3), folder / f"{name}.csv")
    assert load_staging(folder.path, warehouse).failed == ()
    assert warehouse.root.names() == sorted(LAYERS)
    null_values = ("", *NULL_TOKENS)
    for name, staged_df in warehouse.read(STAGING).items():
        expected = (
            tuple(None if text in null_values else text for text in row)
            for row in raw_tables[name].collect()
        )
        assert Counter(collect_sorted_rows(staged_df)) == Counter(expected)


def test_missing_files_and_extra_fields_are_reported_without_aborting(
    folder, warehouse
):
    (folder / "vendors.csv").write_text(
        f"{HEADER}\ngood,1,porto,SP\nbad,1,porto,sul,SP\n"
    )
    for _ in range(2):
        checks = load_staging(folder.path, warehouse, {"sellers": "vendors.csv"})
    expected = {name: (name, None, None, "MISSING") for name in TABLES} | {
        "sellers": ("sellers", 2, 1, "MISMATCH")
    }
    assert collect_sorted_rows(checks.rows) == sorted(expected.values())
    assert collect_sorted_rows(warehouse.read(STAGING)["sellers"]) == [
        ("good", "1", "porto", "SP")
    ]
    assert collect_sorted_rows(
        warehouse.read(QUALITY)["rejected_records"].select("record")
    ) == [("bad,1,porto,sul,SP",)]


def test_file_with_mismatched_header_is_not_loaded(folder, warehouse):
    (folder / "sellers.csv").write_text(
        "seller_id,seller_city,seller_zip_code_prefix,seller_state\ns,porto,1,SP\n"
    )
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        load_staging(folder.path, warehouse)
    assert "sellers" not in warehouse.read(STAGING)


def test_directory_without_exports_raises(folder, warehouse):
    with pytest.raises(FileNotFoundError):
        load_staging(folder.path, warehouse)


def test_parse_deliveries_reports_rejects_per_file(spark):
    files = [(1, f"{HEADER}\na\nb,,,,\nc\n"), (2, "id,city\na,porto\n"), (3, "")]
    deliveries = parse_deliveries(
        literal_table(spark, files, "file_id BIGINT, content STRING"), SELLERS
    )
    assert collect_sorted_rows(deliveries.records.select("file_id", "seller_id")) == [
        (1, "a"),
        (1, "c"),
    ]
    assert collect_sorted_rows(deliveries.rejects) == [
        (1, 2, "too_many_fields", "b,,,,"),
        (2, 0, "wrong_header", "id,city"),
        (3, 0, "wrong_header", None),
    ]
