"""Split multiline CSV files into records in parallel, with one task per block.

Whether a line break ends a record depends on every preceding quote, which a task reading from the
middle of a file cannot see. However, a block can only start inside or outside a quoted field. The first
pass parses both cases and emits one summary row per block, used to resolve the actual start state and
record count. The second pass joins lines within each block. Only fragments at block boundaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.csv_syntax import is_blank, has_unclosed_quote
from tallyhouse.functions.expressions import alias_exprs, alias_columns, sum_counts
from tallyhouse.operators.frames import unpivot_exprs
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shipping import ship_library

# Longer records are rejected: they result from an unmatched quote consuming the following lines.
MAX_RECORD_BYTES = 16 << 20

BLOCK_KEY = ["file", "block_start"]
FILE_WINDOW = "OVER (PARTITION BY file ORDER BY block_start)"
PARSE_RESULT_TYPE = pa.struct(
    {
        "records": pa.int64(),
        "is_open": pa.bool_(),
        "head": pa.string(),
        "tail": pa.string(),
    }
)
BLOCK_SUMMARY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "block_start": pa.int64(),
        "outside": PARSE_RESULT_TYPE,
        "inside": PARSE_RESULT_TYPE,
    }
)


def stitch_records(lines_df: DataFrame) -> tuple[int, DataFrame]:
    """Return the record count (excluding headers) and a DataFrame of ``file``, ``record``, ``is_first`` and ``is_closed``.

    ``lines_df`` must be a text file scan split on line feeds only. Blank lines are not records. If a file
    ends inside a quoted field, its last record has ``is_closed`` false. Oversized records may be null.
    """
    ship_library(lines_df.sparkSession)
    flagged_df = lines_df.selectExpr(
        "value",
        *alias_exprs(
            file="_metadata.file_path",
            block_start="_metadata.file_block_start",
            is_blank=is_blank("value"),
            from_outside=has_unclosed_quote("value"),
            from_inside=has_unclosed_quote("""('"' || value)"""),
        ),
    )
    resolved_df = _resolve_block_states(
        flagged_df.mapInArrow(
            _summarize_blocks, from_arrow_schema(BLOCK_SUMMARY_SCHEMA)
        )
    )
    observation = Observation()
    observed_df = resolved_df.observe(
        observation,
        *alias_columns(
            records=sum_counts("records + int(is_unclosed) - int(ends_first)")
        ),
    )
    blocks_df = materialize(observed_df, "csv")
    record_count = observation.get["records"]

    # Safe to broadcast: at most one row per block, no more than the block list Spark already holds.
    start_states_df = blocks_df.where("starts_inside OR ends_first").select(
        *BLOCK_KEY, "starts_inside", "ends_first"
    )
    lines_with_state_df = flagged_df.join(
        broadcast(start_states_df), BLOCK_KEY, "left"
    ).fillna(False)
    intra_block_df = lines_with_state_df.mapInArrow(
        _extract_intra_block_records, "file STRING, record STRING, is_first BOOLEAN"
    )
    return record_count, intra_block_df.selectExpr(
        "*", "true AS is_closed"
    ).unionByName(_merge_cross_block_records(blocks_df))


class _BlockParser:
    """Incremental parser for one block, given an assumed initial quote state.

    ``head`` is the end of a record started in an earlier block; ``tail`` is the trailing incomplete record.
    """

    def __init__(self, starts_inside: bool) -> None:
        self._is_open = self._is_in_head = starts_inside
        self._records = 0
        self._head = None
        self._tail = pa.array([], pa.string())

    def feed(self, batch: pa.RecordBatch) -> pa.Array:
        """Parse a batch of lines and return the records that start in this block and end in this batch."""
        open_after = _quote_states(batch, self._is_open)
        end_indices = np.flatnonzero(~open_after)
        lines = pa.concat_arrays([self._tail, batch["value"].cast(pa.string())])
        offsets = np.r_[0, end_indices + 1 + len(self._tail), len(lines)]
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
        records = joined[:-1].filter(pc.invert(batch["is_blank"].take(end_indices)))

        self._is_open, self._records = bool(open_after[-1]), self._records + len(
            records
        )
        self._tail = joined[len(joined) - self._is_open :]
        if (pc.sum(pc.binary_length(self._tail)).as_py() or 0) > MAX_RECORD_BYTES:
            self._tail = pa.nulls(1, pa.string())
        if self._is_in_head and len(records):
            self._is_in_head, self._head, records = (
                False,
                records[0].as_py(),
                records[1:],
            )
        return records

    def outcome(self) -> dict:
        tail = self._tail[0].as_py() if self._is_open else None
        return {
            "records": self._records,
            "is_open": self._is_open,
            "head": self._head,
            "tail": tail,
        }


def _quote_states(batch: pa.RecordBatch, is_open: bool) -> np.ndarray:
    """Return whether a quoted field is open after each line.

    Each line preserves the state, toggles it, or resets it to a fixed value. The state is therefore
    the value at the last reset, inverted once for each toggle since.
    """
    outside, inside = (
        np.r_[is_open, batch[name].to_numpy(False)]
        for name in ("from_outside", "from_inside")
    )
    toggle_counts = np.cumsum(outside & ~inside)
    last_reset = np.maximum.accumulate(
        np.where(outside == inside, np.arange(len(toggle_counts)), 0)
    )
    return ((outside[last_reset] + toggle_counts - toggle_counts[last_reset]) % 2 == 1)[
        1:
    ]


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group batch slices by block key. Relies on a task reading one block at a time, with its lines in order."""

    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in BLOCK_KEY)
        )
        return (batch[start:end] for start, end in pairwise([0, *boundaries.tolist()]))

    chunks = (chunk for batch in batches for chunk in split_by_block(batch))
    return groupby(
        chunks, lambda chunk: tuple(chunk[name][0].as_py() for name in BLOCK_KEY)
    )


def _summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, block_start), chunks in _group_by_block(batches):
        parsers = {"outside": _BlockParser(False)} | (
            {"inside": _BlockParser(True)} if block_start else {}
        )
        for chunk in chunks:
            for parser in parsers.values():
                parser.feed(chunk)
        results = {
            start_state: parser.outcome() for start_state, parser in parsers.items()
        }
        yield pa.RecordBatch.from_pylist(
            [{"file": file, "block_start": block_start, **results}],
            BLOCK_SUMMARY_SCHEMA,
        )


def _resolve_block_states(summaries_df: DataFrame) -> DataFrame:
    """Propagate quote state across each file's blocks, as in ``_quote_states``, and select the matching parse results."""
    reset_expr = "CASE WHEN outside.is_open = inside.is_open THEN int(outside.is_open) + flips END"
    position_columns = alias_columns(
        records_before=f"sum(records) {FILE_WINDOW} - records",
        is_unclosed=f"is_open AND lead(block_start) {FILE_WINDOW} IS NULL",
    )
    return (
        summaries_df.selectExpr(
            "*",
            f"sum(int(outside.is_open AND inside.is_open IS NOT TRUE)) {FILE_WINDOW} AS flips",
        )
        .selectExpr(
            "*",
            f"(coalesce(last({reset_expr}, true) {FILE_WINDOW}, 0) + flips) % 2 = 1 AS ends_inside",
        )
        .selectExpr("*", f"lag(ends_inside, 1, false) {FILE_WINDOW} AS starts_inside")
        .selectExpr(
            *BLOCK_KEY, "starts_inside", "if(starts_inside, inside, outside) AS outcome"
        )
        .select(*BLOCK_KEY, "starts_inside", "outcome.*")
        .select("*", *position_columns)
        .selectExpr(
            "*", "records_before = 0 AND (records > 0 OR is_unclosed) AS ends_first"
        )
    )


def _extract_intra_block_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the records fully contained in one block. ``file`` is only needed, and set, for a file's first record."""
    for (file, _), chunks in _group_by_block(batches):
        for index, chunk in enumerate(chunks):
            if index == 0:
                starts_inside, ends_first = (
                    chunk[name][0].as_py() for name in ("starts_inside", "ends_first")
                )
                parser = _BlockParser(starts_inside)
                header_pending = ends_first and not starts_inside
            records = parser.feed(chunk)
            is_first = np.arange(len(records)) < header_pending
            header_pending = header_pending and not len(records)
            file_paths = pc.if_else(is_first, file, pa.scalar(None, pa.string()))
            yield pa.record_batch(
                {"file": file_paths, "record": records, "is_first": is_first}
            )


def _merge_cross_block_records(blocks_df: DataFrame) -> DataFrame:
    """Reassemble records left incomplete at the end of a block from their tail and head fragments."""
    head_exprs = (
        *BLOCK_KEY,
        "starts_inside AND records > 0",
        "records_before",
        "head",
        "true",
    )
    tail_exprs = (*BLOCK_KEY, "is_open", "records_before + records", "tail", "false")
    size_expr = f"sum(coalesce(octet_length(text), {MAX_RECORD_BYTES + 1})) OVER (PARTITION BY file, record_no)"
    record_expr = r"array_join(sort_array(collect_list(struct(block_start, text)) FILTER (WHERE fits)).text, '\n')"
    return (
        unpivot_exprs(
            blocks_df,
            [*BLOCK_KEY, "is_there", "record_no", "text", "closes"],
            [head_exprs, tail_exprs],
        )
        .where("is_there")
        .selectExpr("*", f"{size_expr} <= {MAX_RECORD_BYTES} AS fits")
        .groupBy("file", "record_no", "fits")
        .agg(
            *alias_columns(
                record=f"if(fits, {record_expr}, NULL)",
                is_first="record_no = 0",
                is_closed="bool_or(closes)",
            )
        )
        .drop("record_no", "fits")
    )
