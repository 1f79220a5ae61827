"""Versioned Parquet tables that failed or retried writes cannot corrupt.

Each write is a plain Spark write to a new numbered folder, such as ``000007-full``, and becomes visible
only when a commit in the table's ``_log`` references it. Tables are therefore replaced atomically and
stay readable during a rewrite. Nothing is ever deleted: ``superseded`` lists the folders a retention
policy may remove. Each batch writes only its own rows; ``compact`` is a separate maintenance step.

Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.frames import (
    literal_table,
    null_safe_join_condition,
    union_all,
)
from tallyhouse.operators.picking import last_row_per_key
from tallyhouse.sources.location import Location

VERSION_COLUMN = "_version"
VERSION_NAME = re.compile(r"(\d+)-(full|delta|compact\d+)(?:-(\w+))?")

# IDs make up most of a table, and Spark's default codec finds no repeated sequences in them to compress.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


@dataclass(frozen=True)
class Version:
    """A single write: a full snapshot if ``is_full``, otherwise a delta on top of the previous versions."""

    number: int
    kind: str
    tag: str | None
    table: Location

    @property
    def is_full(self) -> bool:
        return self.kind != "delta"

    @property
    def name(self) -> str:
        return "-".join(filter(None, (f"{self.number:06d}", self.kind, self.tag)))

    @property
    def folder(self) -> Location:
        return self.table / self.name


class VersionedFolder:
    """A folder of numbered versions. Only committed versions are visible to readers."""

    def __init__(self, location: Location) -> None:
        self.location = location
        self._log = location / "_log"

    def exists(self) -> bool:
        return (self._log / "0").exists()

    def has_applied(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return self.exists() and (
            self.current()[-1].tag == tag or (self._log / f"tag_{tag}").exists()
        )

    def current(self) -> list[Version]:
        """Return the latest snapshot and its subsequent deltas, oldest first."""
        return self._versions(self.newest_note()["folders"])

    def newest_note(self) -> dict:
        """Return the latest commit log entry."""
        for commit in self._notes():
            return commit
        raise FileNotFoundError(f"nothing has been stored in {self.location.path}")

    def superseded(self) -> list[Location]:
        """Return the version folders, committed or not, that predate the current snapshot."""
        if not self.exists():
            return []
        snapshot = self.current()[0]
        all_versions = self._versions(self.location.names())
        return [
            version.folder
            for version in all_versions
            if version.number <= snapshot.number and version != snapshot
        ]

    @contextmanager
    def new_version(
        self, is_full: bool = True, tag: str | None = None, **metadata: object
    ) -> Iterator[Version]:
        """Yield a new version to write to, and commit it with ``metadata`` if the context exits without an error."""
        if tag is not None and not re.fullmatch(r"\w+", tag):
            raise ValueError(
                f"a tag may hold only letters, digits and underscores: {tag!r}"
            )
        log_index = self._log_length()
        prior_versions = self.current() if log_index else []
        numbers = count(prior_versions[-1].number + 1 if prior_versions else 1)
        version = _first_unused_version(
            Version(number, "full" if is_full else "delta", tag, self.location)
            for number in numbers
        )
        yield version
        # The latest tag is read from the log. Older tags get a marker file so lookups avoid scanning the log.
        if prior_versions and prior_versions[-1].tag:
            (self._log / f"tag_{prior_versions[-1].tag}").touch()
        self._commit(
            log_index, [version] if is_full else [*prior_versions, version], metadata
        )

    def _commit(
        self, log_index: int, versions: Sequence[Version], metadata: dict
    ) -> None:
        """Atomically append a log entry. Fails if another writer has already committed at ``log_index``."""
        temp_file = self._log / f"draft_{uuid.uuid4().hex}"
        temp_file.write_text(
            json.dumps(metadata | {"folders": [version.name for version in versions]})
        )
        temp_file.rename(self._log / str(log_index))

    def _log_length(self) -> int:
        """Count the log entries by exponential search, which relies on them being numbered without gaps."""
        upper_bound = next(
            2**power for power in count() if not (self._log / str(2**power)).exists()
        )
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda index: not (self._log / str(index)).exists(),
        )

    def _notes(self) -> Iterator[dict]:
        """Lazily read the commit log entries, newest first."""
        return (
            json.loads((self._log / str(index)).read_text())
            for index in reversed(range(self._log_length()))
        )

    def _versions(self, names: Sequence[str]) -> list[Version]:
        matches = filter(None, map(VERSION_NAME.fullmatch, names))
        return [
            Version(int(match[1]), match[2], match[3], self.location)
            for match in matches
        ]


class Table(VersionedFolder):
    """A versioned table that supports full overwrites and appends."""

    def read(self) -> DataFrame:
        commit = self.newest_note()
        return _scan_versions(self._versions(commit["folders"]), commit)

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
        return (
            self.read()
            if self.exists()
            else literal_table(self.location.spark, [], schema)
        )

    def replace(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return it read back from storage."""
        self._store(rows, True, tag)
        return self.read()

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append ``rows``. Retrying a batch with the same tag is idempotent."""
        if tag is None or not self.has_applied(tag):
            self._store(rows, False, tag)

    def compact(self) -> None:
        """Compact the table into one folder, preserving its rows, version number, tags and change history."""
        log_index = self._log_length()
        commit = self.newest_note()
        *prior_versions, latest = self._versions(commit["folders"])
        if prior_versions:
            version = _first_unused_version(
                Version(latest.number, f"compact{n}", latest.tag, self.location)
                for n in count(1)
            )
            _write_version(
                self._as_stored(self.read(), version.number).hint("rebalance"), version
            )
            self._commit(log_index, [version], commit)

    def _store(
        self, rows: DataFrame, is_full: bool, tag: str | None, **metadata: object
    ) -> None:
        """Write and commit a new version, recording the schema in the log so readers can skip schema inference."""
        with self.new_version(
            is_full, tag, schema=self._as_stored(rows, 0).schema.jsonValue(), **metadata
        ) as version:
            _write_version(self._as_stored(rows, version.number), version)

    def _as_stored(self, rows: DataFrame, version_number: int) -> DataFrame:
        return rows


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    ``keep`` is a SQL predicate; a key whose latest row does not satisfy it is treated as deleted.
    """

    def __init__(
        self, location: Location, key: Sequence[str], keep: str = "true"
    ) -> None:
        super().__init__(location)
        self.key = list(key)
        self.keep = keep

    def read(self) -> DataFrame:
        commit = self.newest_note()
        base, *deltas = self._versions(commit["folders"])
        df = _scan_versions([base], commit)
        if deltas:
            changes_df = _scan_versions(deltas, commit)
            changed_keys_df = changes_df.select(self.key)
            unchanged_df = df.join(
                changed_keys_df,
                null_safe_join_condition(df, changed_keys_df, self.key),
                "left_anti",
            )
            df = unchanged_df.unionByName(
                last_row_per_key(changes_df, self.key, [VERSION_COLUMN])
            )
        return df.where(self.keep).drop(VERSION_COLUMN)

    def upsert(self, rows: DataFrame, tag: str | None = None) -> None:
        """Insert ``rows``, replacing existing rows with the same key. Keys must be unique within ``rows``."""
        self.append(rows, tag)

    def accumulate(self, increments_df: DataFrame, tag: str) -> None:
        """Add ``increments_df`` (one row per key) to the stored totals for those keys. Idempotent per tag."""
        if self.exists():
            measures = [
                (column, sql_type)
                for column, sql_type in increments_df.dtypes
                if column not in self.key
            ]
            sum_exprs = {
                column: f"CAST(sum({column}) AS {sql_type})"
                for column, sql_type in measures
            }
            combined_df = union_all(
                [increments_df.selectExpr("*", "true AS _is_touched"), self.read()]
            )
            totals_df = combined_df.groupBy(self.key).agg(
                *alias_columns(**sum_exprs, _is_touched="bool_or(_is_touched)")
            )
            increments_df = totals_df.where("_is_touched").drop("_is_touched")
        self.upsert(increments_df, tag)

    def changes(self, after: int) -> DataFrame | None:
        """Return the rows upserted in versions later than ``after``, even if the table has since been compacted.

        Return None if the table has since been overwritten, or if those deltas were superseded and deleted.
        """
        deltas = []
        for commit in self._notes():
            (version,) = self._versions(commit["folders"][-1:])
            if version.number <= after:
                break
            if version.kind == "full" or (
                version.kind == "delta" and not version.folder.exists()
            ):
                return None
            if version.kind == "delta":
                deltas.append(version)
        return (
            _scan_versions(deltas, self.newest_note()).drop(VERSION_COLUMN)
            if deltas
            else self.read().where("false")
        )

    def _store(
        self, rows: DataFrame, is_full: bool, tag: str | None, **metadata: object
    ) -> None:
        super()._store(rows, is_full, tag, key=self.key, keep=self.keep, **metadata)

    def _as_stored(self, rows: DataFrame, version_number: int) -> DataFrame:
        return rows.selectExpr("*", f"{version_number} AS {VERSION_COLUMN}")


def open_table(location: Location) -> Table:
    """Open an existing table as a ``KeyedTable`` or ``Table``, based on its latest commit."""
    commit = VersionedFolder(location).newest_note()
    return (
        KeyedTable(location, commit["key"], commit["keep"])
        if "key" in commit
        else Table(location)
    )


def _first_unused_version(candidates: Iterator[Version]) -> Version:
    """Return the first candidate whose folder does not exist, skipping folders left by failed writes."""
    return next(version for version in candidates if not version.folder.exists())


def _write_version(rows: DataFrame, version: Version) -> None:
    rows.write.options(**COMPRESSION).parquet(version.folder.path)


def _scan_versions(versions: Sequence[Version], commit: dict) -> DataFrame:
    """Read ``versions`` in a single scan, using the schema recorded in ``commit``."""
    reader = versions[0].table.spark.read.schema(StructType.fromJson(commit["schema"]))
    return reader.parquet(*(version.folder.path for version in versions))
