"""Parse small partner-delivered CSV files, stored one per row as ``file_id`` and ``content``.

Unlike the main exports, these files may be malformed, and one bad file must not block the
others. Each file is therefore validated independently, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.csv_syntax import parse_fields, null_if_missing, split_records
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.model import TableSpec


@dataclass(frozen=True)
class ParsedDeliveries:
    """Parse results: one row per record, or a single row for a file that is rejected entirely."""

    rows: DataFrame
    spec: TableSpec

    @property
    def records(self) -> DataFrame:
        """Valid records as string-typed staging columns, with their ``file_id``."""
        return self.rows.where("problem IS NULL").select("file_id", *self.spec.columns)

    @property
    def rejects(self) -> DataFrame:
        """Rejected records with the rejection reason. Records are numbered from 1; the header is record 0."""
        return self.rows.where("problem IS NOT NULL").select(
            "file_id", "record_no", "problem", "rejected_text"
        )


def parse_deliveries(files_df: DataFrame, spec: TableSpec) -> ParsedDeliveries:
    """Parse and validate CSV files. Headers must match ``spec``; records may omit trailing fields but not add any."""
    header_matches_expr = (
        f"{parse_fields('get(records, 0)')} <=> array{tuple(spec.columns)!r}"
    )
    records_expr = "if(header_fits, records, array(get(records, 0)))"
    reject_reason_expr = f"""CASE WHEN NOT header_fits THEN 'wrong_header'
                       WHEN size(fields) > {len(spec.columns)} THEN 'too_many_fields' END"""
    field_exprs = {
        column: null_if_missing(f"get(fields, {position})")
        for position, column in enumerate(spec.columns)
    }
    parsed_df = (
        files_df.select("file_id", *alias_columns(records=split_records("content")))
        .select("*", *alias_columns(header_fits=header_matches_expr))
        .selectExpr(
            "file_id",
            "header_fits",
            f"posexplode({records_expr}) AS (record_no, record)",
        )
        .where("record_no > 0 OR NOT header_fits")
        # Explode a single-element array so that downstream filters do not parse the record again.
        .selectExpr("*", f"explode(array({parse_fields('record')})) AS fields")
        .select("*", *alias_columns(problem=reject_reason_expr))
        .select(
            "file_id",
            "record_no",
            "problem",
            *alias_columns(
                rejected_text="if(problem IS NULL, NULL, record)", **field_exprs
            ),
        )
    )
    return ParsedDeliveries(parsed_df, spec)
