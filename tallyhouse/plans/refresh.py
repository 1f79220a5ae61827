"""End-to-end refresh pipeline, from CSV ingestion to report publishing and the final baseline check.

Each stage reads only the stored output of earlier stages and replaces each of its own tables atomically.
An interrupted refresh can therefore be rerun in full or resumed from the stage where it stopped.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import astuple, dataclass
from enum import StrEnum

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import literal_table
from tallyhouse.plans import stages
from tallyhouse.quality.builtin import BUILTIN_RULES
from tallyhouse.quality.rules import Rule
from tallyhouse.reconciliation.gates import Checks, GateError, build_baseline_table
from tallyhouse.sources.stored import VersionedFolder
from tallyhouse.sources.views import register_views, update_views
from tallyhouse.sources.warehouse import ANALYTICS, CLEAN, QUALITY, STAGING, Warehouse

log = logging.getLogger(__name__)

STAGE_NAMES = (
    "ingestion",
    "validation",
    "cleaning",
    "analytics",
    "reporting",
    "baseline",
)
REFRESH_LOG_TABLE = "refresh_log"
LOG_SCHEMA = "stage_no INT, stage STRING, status STRING, failed_checks ARRAY<STRING>, seconds DOUBLE, error STRING"

# Directory holding a start marker for each run and a completion marker for each stage it finishes.
JOURNAL = "journal"


class StageStatus(StrEnum):
    """Final status of a stage. ``REUSED`` means it was already completed by the run being resumed."""

    COMPLETED = "completed"
    REUSED = "reused"
    FAILED = "failed"
    SKIPPED = "skipped"


@dataclass(frozen=True)
class StageOutcome:
    """Result of a stage. ``failed_checks`` is None if the stage did not reach its checks."""

    stage_no: int
    stage: str
    status: StageStatus
    failed_checks: tuple[str, ...] | None = None
    seconds: float | None = None
    error: str | None = None


class RefreshError(RuntimeError):
    """Raised when a stage fails. ``outcomes`` holds the outcome of every stage."""

    def __init__(self, outcomes: list[StageOutcome]) -> None:
        failed = next(
            outcome for outcome in outcomes if outcome.status is StageStatus.FAILED
        )
        super().__init__(
            f"stage {failed.stage_no} ({failed.stage}) failed: {failed.error}"
        )
        self.outcomes = outcomes


def refresh(
    exports_dir: str,
    warehouse: Warehouse,
    *,
    file_names: Mapping[str, str] | None = None,
    rules: Sequence[Rule] = BUILTIN_RULES,
    faulty_rule_ids: Sequence[str] = (),
    expected: Mapping[str, float] | None = None,
    enforce_gates: bool = True,
    only: Collection[str] = STAGE_NAMES,
    resume: bool = False,
    view_prefix: str = "",
) -> list[StageOutcome]:
    """Run the stages in order, write their outcomes to ``quality/refresh_log``, and return them.

    The run aborts with a ``RefreshError`` at the first stage that raises an exception or fails an
    enforced gate. Failed quality rules never abort it. The last stage compares the headline metrics
    with ``expected``, falling back to the baseline recorded in the warehouse, if there is one.

    ``resume`` assumes the exports are unchanged since the previous run. If that run was incomplete,
    its completed stages are not rerun.

    The marts are published as the catalog views ``<view_prefix>analytics.v_*``. Any existing views of the
    other layers under that prefix are updated as well.
    """
    if unknown_stages := sorted(set(only) - set(STAGE_NAMES)):
        raise ValueError(f"unknown stages: {', '.join(unknown_stages)}")
    baseline = _resolve_baseline(warehouse, expected)
    read_layer = warehouse.read

    def publish_marts() -> Checks:
        checks = stages.publish_stored_marts(warehouse)
        register_views(warehouse, view_prefix, [ANALYTICS])
        return checks

    jobs = {
        "ingestion": lambda: stages.load_staging(exports_dir, warehouse, file_names),
        "validation": lambda: stages.validate(
            read_layer(STAGING), warehouse, rules, faulty_rule_ids
        ),
        "cleaning": lambda: stages.build_clean_layer(read_layer(STAGING), warehouse),
        "analytics": publish_marts,
        "reporting": lambda: stages.publish_report(
            read_layer(ANALYTICS), read_layer(CLEAN), warehouse, enforce_gates
        ),
        "baseline": lambda: stages.check_baseline(
            read_layer(ANALYTICS), baseline, warehouse, enforce_gates
        ),
    }
    journal = VersionedFolder(warehouse.root / JOURNAL)
    completed_stages = _start_or_resume_run(
        journal, [stage for stage in STAGE_NAMES if stage in only], resume
    )

    outcomes: list[StageOutcome] = []
    failure = None
    for stage_no, stage in enumerate(STAGE_NAMES, start=1):
        if failure or stage not in only:
            outcome = StageOutcome(stage_no, stage, StageStatus.SKIPPED)
        elif stage in completed_stages:
            outcome = StageOutcome(stage_no, stage, StageStatus.REUSED)
        else:
            outcome, failure = _run_stage(stage_no, stage, jobs[stage], journal)
        outcomes.append(outcome)

    log_entries = literal_table(warehouse.spark, map(astuple, outcomes), LOG_SCHEMA)
    warehouse.table(QUALITY, REFRESH_LOG_TABLE).replace(log_entries)
    update_views(warehouse, view_prefix, [STAGING, QUALITY, CLEAN])
    if failure:
        raise RefreshError(outcomes) from failure
    return outcomes


def _start_or_resume_run(
    journal: VersionedFolder, requested_stages: list[str], resume: bool
) -> list[str]:
    """Resume an incomplete run of the requested stages and return its completed stages, or start a new run."""
    if resume and journal.exists():
        _, *completed_stages = (marker.tag for marker in journal.current())
        if (
            completed_stages != requested_stages
            and completed_stages == requested_stages[: len(completed_stages)]
        ):
            return completed_stages
    with journal.new_version(is_full=True, tag="start"):
        return []


def _run_stage(
    stage_no: int, stage: str, job: Callable[[], Checks], journal: VersionedFolder
) -> tuple[StageOutcome, Exception | None]:
    start_time = time.monotonic()
    try:
        with journal.new_version(is_full=False, tag=stage):
            failed_checks = job().failed
    except Exception as error:
        log.error("%s failed: %s", stage, error)
        failed_checks = error.failed_checks if isinstance(error, GateError) else None
        return (
            StageOutcome(
                stage_no,
                stage,
                StageStatus.FAILED,
                failed_checks,
                time.monotonic() - start_time,
                str(error),
            ),
            error,
        )
    elapsed_seconds = time.monotonic() - start_time
    log.info(
        "%s completed in %.1f s with %d failed checks",
        stage,
        elapsed_seconds,
        len(failed_checks),
    )
    return (
        StageOutcome(
            stage_no, stage, StageStatus.COMPLETED, failed_checks, elapsed_seconds
        ),
        None,
    )


def _resolve_baseline(
    warehouse: Warehouse, expected: Mapping[str, float] | None
) -> DataFrame:
    baseline_table = warehouse.table(QUALITY, stages.BASELINE_TABLE)
    if expected is None and baseline_table.exists():
        return baseline_table.read()
    if expected is None:
        log.warning(
            "no baseline is given or recorded, so no headline metric is checked"
        )
    return build_baseline_table(warehouse.spark, expected or {})
