"""Command-line interface: one subcommand per job, with an exit status that a scheduler can act on."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

import tallyhouse
from tallyhouse.model import TABLES
from tallyhouse.plans import stages
from tallyhouse.plans.refresh import (
    STAGE_NAMES,
    StageOutcome,
    RefreshError,
    StageStatus,
    refresh,
)
from tallyhouse.plans.release import release
from tallyhouse.plans.strict import STRICT, run_strict_refresh
from tallyhouse.quality.builtin import BUILTIN_RULES
from tallyhouse.quality.catalog import CatalogRules, read_rules
from tallyhouse.quality.investigation import investigate
from tallyhouse.reconciliation.causes import cross_grain_causes
from tallyhouse.reconciliation.gates import GateError, headline_metrics
from tallyhouse.registry import discover_queries
from tallyhouse.session import build_session
from tallyhouse.sources.location import Location
from tallyhouse.sources.scratch import temporary_tables
from tallyhouse.sources.views import register_views, update_views
from tallyhouse.sources.warehouse import ANALYTICS, CLEAN, QUALITY, STAGING, Warehouse

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]

# Small quality-layer tables to print for each stage that ran its checks.
STAGE_FINDINGS = {
    "ingestion": ("load_counts",),
    "cleaning": ("row_accounts", "blanked_milestones", "volumes"),
    "analytics": ("mart_checks", "kpi_values"),
    "reporting": ("cross_grain_checks",),
    "baseline": ("baseline_checks",),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 if a stage or a quality gate failed, else 0."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    try:
        with temporary_tables(spark):
            arguments.run(spark, arguments)
    except (RefreshError, GateError) as error:
        is_gate_failure = isinstance(error.__cause__ or error, GateError)
        log.error("%s", error, exc_info=not is_gate_failure)
        return 1
    return 0


def run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the CSV exports, validate and clean them, and publish the marts and the report."""
    warehouse = Warehouse(spark, arguments.warehouse)
    custom_rules = CatalogRules([], [])
    if arguments.rules:
        columns_by_table = {name: spec.columns for name, spec in TABLES.items()}
        custom_rules = read_rules(spark.read.parquet(arguments.rules), columns_by_table)
    try:
        outcomes = refresh(
            arguments.exports,
            warehouse,
            file_names=dict(arguments.file),
            rules=[*BUILTIN_RULES, *custom_rules.rules],
            faulty_rule_ids=custom_rules.faulty_ids,
            expected=(
                json.loads(Location(spark, arguments.baseline).read_text())
                if arguments.baseline
                else None
            ),
            enforce_gates=not arguments.record_only,
            only=arguments.only,
            resume=arguments.resume,
            view_prefix=arguments.prefix,
        )
    except RefreshError as error:
        _print_outcomes(error.outcomes, warehouse)
        raise
    _print_outcomes(outcomes, warehouse)


def run_strict(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish a second set of marts and a report, excluding staging rows that violate a severe rule."""
    warehouse = Warehouse(spark, arguments.warehouse)
    _show_table(
        "strict metrics",
        headline_metrics(run_strict_refresh(warehouse.read(STAGING), warehouse)),
    )


def release_records(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Apply corrections to the quarantined records, and return those that pass to the clean layer."""
    warehouse = Warehouse(spark, arguments.warehouse)
    decisions = release(spark.read.parquet(arguments.corrections), warehouse)
    update_views(warehouse, arguments.prefix, [QUALITY, CLEAN])
    _show_table("records", decisions.groupBy("source_table", "status").count())


def approve_baseline(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Record the published headline metrics as the baseline that later refreshes must match."""
    warehouse = Warehouse(spark, arguments.warehouse)
    _show_table(
        "baseline", stages.record_baseline(warehouse.read(ANALYTICS), warehouse)
    )


def run_investigation(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Report co-occurring anomalies, their business impact, and the causes of discrepancies between marts."""
    warehouse = Warehouse(spark, arguments.warehouse)
    findings = investigate(warehouse.read(STAGING))
    if clean := warehouse.read(CLEAN):
        findings["cross_grain_causes"] = cross_grain_causes(clean)
    for name, df in warehouse.replace(QUALITY, findings).items():
        _show_table(name, df)


def publish_views(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Register a catalog view for each stored table, for SQL users and dashboards."""
    print(
        *register_views(Warehouse(spark, arguments.warehouse), arguments.prefix),
        sep="\n",
    )


def compact_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact the small directories of streamed and merged tables. Run only while their writers are idle."""
    Warehouse(spark, arguments.warehouse).compact()


def list_superseded(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the directories of old table versions, which a retention job may remove."""
    standard_warehouse = Warehouse(spark, arguments.warehouse)
    for warehouse in (standard_warehouse, standard_warehouse.annex(STRICT)):
        for folder in (
            *warehouse.superseded(),
            *stages.get_report_store(warehouse).superseded(),
        ):
            print(folder.path)


def run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a predefined query on a directory of raw Parquet tables."""
    query = discover_queries()[arguments.name]
    output_kwargs = (
        {"output_dir": arguments.warehouse}
        if "output_dir" in signature(query).parameters
        else {}
    )
    result = query(spark, arguments.data, **output_kwargs)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        _show_table(arguments.name, result)


def _print_outcomes(outcomes: Sequence[StageOutcome], warehouse: Warehouse) -> None:
    for outcome in outcomes:
        if outcome.failed_checks is not None:
            for name in STAGE_FINDINGS.get(outcome.stage, ()):
                _show_table(name, warehouse.table(QUALITY, name).read())
    for outcome in outcomes:
        elapsed = (
            f" after {outcome.seconds:.1f} s"
            if outcome.status in (StageStatus.COMPLETED, StageStatus.FAILED)
            else ""
        )
        failed = (
            f"; failed checks: {', '.join(outcome.failed_checks)}"
            if outcome.failed_checks
            else ""
        )
        print(f"{outcome.stage_no}. {outcome.stage}: {outcome.status}{elapsed}{failed}")
    if latest := stages.get_report_store(warehouse).latest():
        print(f"latest report (run {latest.run_no}): {latest.folder.path}")


def _show_table(title: str, df: DataFrame) -> None:
    print(title)
    df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=tallyhouse.__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_warehouse_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the folder that holds all results"
        )
        subparser.add_argument(
            "--prefix",
            default="",
            help="put before the database names of the warehouse's views",
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_refresh_options(add_warehouse_command("refresh", run_refresh))
    add_warehouse_command("strict", run_strict)
    release_parser = add_warehouse_command("release", release_records)
    release_parser.add_argument(
        "--corrections", required=True, help="a Parquet table of corrected fields"
    )
    add_warehouse_command("approve", approve_baseline)
    add_warehouse_command("investigate", run_investigation)
    add_warehouse_command("views", publish_views)
    add_warehouse_command("compact", compact_tables)
    add_warehouse_command("superseded", list_superseded)

    queries = discover_queries()
    query_parser = subparsers.add_parser(
        "query",
        help=run_query.__doc__,
        description=run_query.__doc__,
        epilog="\n".join(
            f"{name:28}{function.__doc__.splitlines()[0]}"
            for name, function in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder with raw_<table>.parquet"
    )
    query_parser.add_argument(
        "--warehouse", help="where a query that stores tables or models puts them"
    )
    query_parser.add_argument(
        "--save",
        help="a new folder for the whole result as Parquet, instead of printing its head",
    )
    query_parser.set_defaults(run=run_query)
    return parser


def _add_refresh_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--exports",
        required=True,
        help="the folder with a file or folder <table>.csv per table",
    )
    parser.add_argument(
        "--file",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="an export with another name",
    )
    parser.add_argument("--rules", help="a Parquet table of further quality rules")
    parser.add_argument(
        "--baseline", help="a JSON file of metric names and their approved values"
    )
    parser.add_argument(
        "--record-only",
        action="store_true",
        help="let gates record their verdicts but stop nothing",
    )
    parser.add_argument(
        "--only",
        nargs="+",
        choices=STAGE_NAMES,
        default=STAGE_NAMES,
        help="run just these stages",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="continue an unfinished run on the same exports",
    )
