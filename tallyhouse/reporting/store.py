"""Storage for the latest report and an archive of all earlier reports.

A report is a directory with one CSV dataset per section, which a workbook or dashboard can load
directly. It is written as a draft and published only when complete, so a failed run changes neither
the latest report nor the archive. The latest report is always stored directly in ``latest``.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.session import map_in_parallel
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.datasets import LazyTables, Tables
from tallyhouse.sources.location import Location

MANIFEST_FILE = "manifest.json"
ARCHIVE_NAME_FORMAT = "%Y-%m-%d_%H-%M-%S"


@dataclass(frozen=True)
class StoredReport:
    """A published copy of a report. Its manifest records the run number and section schemas."""

    name: str
    folder: Location

    @property
    def run_no(self) -> int:
        return self._manifest["run_no"]

    @property
    def sections(self) -> Tables:
        schemas = {
            title: StructType.fromJson(schema)
            for title, schema in self._manifest["sections"].items()
        }
        return LazyTables(
            schemas,
            lambda title: read_csv(_section_folder(self.folder, title), schemas[title]),
        )

    @cached_property
    def _manifest(self) -> dict:
        return json.loads((self.folder / MANIFEST_FILE).read_text())


class ReportStore:
    """Manages the ``latest``, ``archive``, ``drafts`` and ``former`` directories under one root."""

    def __init__(self, root: Location) -> None:
        self._latest = root / "latest"
        self._archive = root / "archive"
        self._drafts = root / "drafts"
        self._former = root / "former"

    def latest(self) -> StoredReport | None:
        """Return the report from the last successful run, or ``None`` if there is none."""
        return StoredReport("latest", self._latest) if self._latest.exists() else None

    def archived(self) -> list[StoredReport]:
        """Return the reports from all successful runs, ordered by name."""
        return [
            StoredReport(name, self._archive / name) for name in self._archive.names()
        ]

    def superseded(self) -> list[Location]:
        """Return the locations of previous ``latest`` reports. Each also has a copy in the archive."""
        return [self._former / name for name in self._former.names()]

    def publish(
        self, sections: Tables, created_at: datetime, run_no: int | None = None
    ) -> StoredReport:
        """Archive a report and promote it to ``latest``. Runs are numbered consecutively by default."""
        draft_dir = self._drafts / uuid.uuid4().hex

        def write_section(title: str) -> DataFrame:
            write_csv(sections[title], _section_folder(draft_dir, title))
            return sections[title]

        section_dfs = map_in_parallel(draft_dir.spark, write_section, sections)
        manifest = {
            "run_no": len(self.archived()) + 1 if run_no is None else run_no,
            "created_at": created_at.isoformat(),
            "sections": {
                title: df.schema.jsonValue()
                for title, df in zip(sections, section_dfs, strict=True)
            },
        }
        (draft_dir / MANIFEST_FILE).write_text(json.dumps(manifest, indent=2))

        new_latest_dir = self._drafts / uuid.uuid4().hex
        draft_dir.copy_to(new_latest_dir)
        self._archive.make_folder()
        archive_name = self._claim_name(created_at)
        draft_dir.rename(self._archive / archive_name)

        # Promote only after archiving. Swap whole directories so sections from different runs never mix.
        if self._latest.exists():
            self._former.make_folder()
            self._latest.rename(self._former / f"before_{archive_name}")
        new_latest_dir.rename(self._latest)
        return StoredReport("latest", self._latest)

    def _claim_name(self, created_at: datetime) -> str:
        """Reserve a timestamped archive name, suffixed if taken. A marker file resolves races between runs."""
        timestamp = created_at.strftime(ARCHIVE_NAME_FORMAT)
        candidate_names = chain(
            [timestamp], (f"{timestamp}_{suffix}" for suffix in count(1))
        )
        available_names = (
            name for name in candidate_names if not (self._archive / name).exists()
        )
        return next(
            name for name in available_names if (self._drafts / f"{name}.taken").touch()
        )


def _section_folder(report_dir: Location, title: str) -> Location:
    return report_dir / title.lower().replace(" ", "_")
