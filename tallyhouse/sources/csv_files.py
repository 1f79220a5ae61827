"""Read and write CSV files, and parse exports into string-typed staging tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.csv_syntax import (
    parse_fields,
    is_blank,
    has_unclosed_quote,
    null_if_missing,
)
from tallyhouse.functions.expressions import alias_exprs, alias_columns, sum_counts
from tallyhouse.model import TableSpec
from tallyhouse.operators.joins import get_shuffle_partitions
from tallyhouse.sources.csv_stitching import MAX_RECORD_BYTES, stitch_records
from tallyhouse.sources.location import Location

# Standard CSV, preserving leading and trailing whitespace in values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Files with these extensions are not splittable and must be decompressed by a single task.
UNSPLITTABLE_EXTENSIONS = (
    ".gz",
    ".gzip",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
# Assumed ratio of uncompressed to compressed size for these files.
COMPRESSION_RATIO = 4

# Write many small files so that they can be read in parallel.
GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 25_000,
}


def write_csv(df: DataFrame, output_dir: Location, packed: bool = False) -> None:
    """Write UTF-8 CSV files with headers to a new directory, gzipped if ``packed``. Nulls become empty fields."""
    df.write.options(**CSV_OPTIONS, **(GZIP_WRITE_OPTIONS if packed else {})).csv(
        output_dir.path
    )


def read_csv(input_dir: Location, schema: StructType) -> DataFrame:
    """Read a CSV dataset written by ``write_csv``."""
    return input_dir.spark.read.options(**CSV_OPTIONS, multiLine=True).csv(
        input_dir.path, schema=schema
    )


@dataclass(frozen=True)
class CsvExport:
    """A parsed table export: the source record count, valid rows, and rejected records with their ``problem``."""

    record_count: int
    rows: DataFrame
    rejects: DataFrame


def read_export(source: Location, spec: TableSpec) -> CsvExport:
    """Read a table's CSV file or directory with every column as a string.

    Parsing follows ``csv_syntax`` regardless of input size. Missing values become null and all other text
    is preserved exactly. A header that does not match the declared columns raises an error. Records with
    extra fields, an unclosed quote, or more than ``MAX_RECORD_BYTES`` are rejected. Records are counted
    in a separate quote-aware pass that does not parse fields.
    """
    lines_df = source.spark.read.text(source.path, lineSep="\n")
    # Free text almost always contains line breaks, so skip the scan that checks for single-line records.
    record_count = (
        None if spec.has_free_text else _count_records_if_single_line(lines_df, spec)
    )
    if record_count is not None:
        records_df = lines_df.where(
            f"NOT ({is_blank('value')} OR {_is_header_expr('value', spec)})"
        )
        records_df = records_df.selectExpr("value AS record", "true AS is_closed")
    else:
        record_count, records_df = stitch_records(lines_df)
        is_data = f"""CASE WHEN NOT is_first THEN true WHEN {_is_header_expr("record", spec)} THEN false
                           ELSE raise_error('wrong header in ' || file) END"""
        records_df = records_df.where(is_data).select("record", "is_closed")
    if any(
        path.endswith(UNSPLITTABLE_EXTENSIONS) for path in lines_df.inputFiles()
    ) and _has_large_unsplittable_file(source):
        records_df = records_df.repartition(get_shuffle_partitions(lines_df), "record")

    strip_cr_expr = (
        r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"
    )
    reject_reason = f"""CASE WHEN NOT is_closed THEN 'unclosed_quote'
                       WHEN record IS NULL OR octet_length(record) > {MAX_RECORD_BYTES} THEN 'too_long'
                       WHEN size(fields) > {len(spec.columns)} THEN 'too_many_fields' END"""
    # Exploding a single-element array prevents downstream filters from parsing the record again.
    parsed_df = records_df.selectExpr(f"{strip_cr_expr} AS record", "is_closed")
    parsed_df = parsed_df.selectExpr(
        "*", f"explode(array({parse_fields('record')})) AS fields"
    )
    column_exprs = alias_exprs(
        **{
            name: null_if_missing(f"get(fields, {index})")
            for index, name in enumerate(spec.columns)
        }
    )
    rejected_df = parsed_df.selectExpr(f"{reject_reason} AS problem", "record").where(
        "problem IS NOT NULL"
    )
    return CsvExport(
        record_count,
        parsed_df.where(f"{reject_reason} IS NULL").selectExpr(*column_exprs),
        rejected_df,
    )


def _has_large_unsplittable_file(source: Location) -> bool:
    """Check whether any unsplittable file's estimated uncompressed size exceeds ``maxPartitionBytes``."""
    max_compressed_bytes = (
        source.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        // COMPRESSION_RATIO
    )
    is_unsplittable = " OR ".join(
        f"endswith(path, '{extension}')" for extension in UNSPLITTABLE_EXTENSIONS
    )
    files_df = (
        source.spark.read.format("binaryFile")
        .load(source.path)
        .select("path", "length")
    )
    return not files_df.where(
        f"length > {max_compressed_bytes} AND ({is_unsplittable})"
    ).isEmpty()


def _is_header_expr(record: str, spec: TableSpec) -> str:
    """Build a SQL predicate that matches the table's header, ignoring case and optional quotes."""
    header_pattern = ",".join(f'(?:{column}|"{column}")' for column in spec.columns)
    return rf"({record} RLIKE r'\A(?i)\uFEFF?{header_pattern}\r?\z')"


def _count_records_if_single_line(lines_df: DataFrame, spec: TableSpec) -> int | None:
    """Return the record count if every file has a header and one record per line (the common case), else ``None``."""
    line_exprs = alias_exprs(
        line_no="monotonically_increasing_id()",
        is_filled=f"NOT {is_blank('value')}",
        is_header=_is_header_expr("value", spec),
    )
    is_header_first = "count_if(is_header) = 1 AND min(if(is_header, line_no, NULL)) = min(if(is_filled, line_no, NULL))"
    block_aggregates = alias_columns(
        records="count_if(is_filled AND NOT is_header)",
        has_open_quote=f"bool_or({has_unclosed_quote('value')})",
        is_header_in_place=f"if(file_block_start = 0, {is_header_first}, count_if(is_header) = 0)",
    )
    count_expr = f"if(count_if(has_open_quote OR NOT is_header_in_place) = 0, {sum_counts('records')}, NULL)"
    flagged_df = lines_df.selectExpr(
        "value", "_metadata.file_path", "_metadata.file_block_start", *line_exprs
    )
    return (
        flagged_df.groupBy("file_path", "file_block_start")
        .agg(*block_aggregates)
        .selectExpr(count_expr)
        .first()[0]
    )
