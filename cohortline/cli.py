"""Command-line interface for running study stages, ingesting deliveries, and executing queries or SQL."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortline.config import StudyConfig
from cohortline.errors import StudyError
from cohortline.plans.deliveries import (
    apply_delivery,
    collect_study_totals,
    with_deliveries,
)
from cohortline.plans.runner import StudyRun
from cohortline.plans.steps import STAGES
from cohortline.plans.study import Study
from cohortline.queries import catalog
from cohortline.session import open_session
from cohortline.sources.named_tables import DEFAULT_NAMESPACE, NamedStore
from cohortline.sources.store import StudyStore
from cohortline.sources.tables import SourceTables

MAX_DISPLAY_ROWS = 50


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    session.add_argument(
        "--namespace", help="keep the study as named tables in this namespace"
    )
    session.set_defaults(config=None, set=[])
    shared = argparse.ArgumentParser(add_help=False, parents=[session])
    shared.add_argument(
        "--data", required=True, help="folder with the input tables as NAME.parquet"
    )
    shared.add_argument("--config", type=Path, help="JSON file with study settings")
    shared.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one study setting",
    )

    parser = argparse.ArgumentParser(
        prog="cohortline", description="Cohort studies on health claims."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run", parents=[shared], help="run the study's stages")
    run.add_argument(
        "--study", required=True, help="folder for the study's tables and results"
    )
    run.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )
    run.add_argument(
        "--resume",
        action="store_true",
        help="keep what is finished and still up to date",
    )
    run.add_argument(
        "--no-load", action="store_true", help="read the input tables where they are"
    )
    run.add_argument(
        "--with-deliveries",
        action="store_true",
        help="merge in the later deliveries first",
    )
    query = commands.add_parser("query", parents=[shared], help="run one query")
    query.add_argument("name", choices=catalog(), metavar="NAME")
    query.add_argument("--study", help="folder for what the query stores")
    deliver = commands.add_parser(
        "deliver", parents=[session], help="take one delivery into a stored study"
    )
    deliver.add_argument(
        "delivery", help="folder with claim_extract_lines, registry_corrections or both"
    )
    deliver.add_argument(
        "--study", required=True, help="folder of the study, which keeps its settings"
    )
    sql = commands.add_parser(
        "sql", parents=[session], help="run SQL on a study's named tables"
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--study", required=True, help="folder of a study that was run with --namespace"
    )
    for command in (deliver, sql):
        command.add_argument(
            "--data",
            help="folder with the input tables, if the study was run with --no-load",
        )
    for command in (query, sql):
        command.add_argument(
            "--output",
            help="new folder for the result as Parquet; else its first rows are shown",
        )
    commands.add_parser("list", help="list the queries")
    return parser


def _load_config(arguments: argparse.Namespace) -> StudyConfig:
    settings = (
        json.loads(arguments.config.read_text(encoding="utf-8"))
        if arguments.config
        else {}
    )
    for assignment in arguments.set:
        name, _, raw_value = assignment.partition("=")
        try:
            settings[name] = json.loads(raw_value)
        except json.JSONDecodeError:
            settings[name] = raw_value
    return StudyConfig.from_dict(settings)


def _open_store(spark: SparkSession, arguments: argparse.Namespace) -> StudyStore:
    if arguments.namespace:
        return NamedStore(spark, arguments.study, arguments.namespace)
    return StudyStore(spark, arguments.study)


def _resolve_sources(store: StudyStore, arguments: argparse.Namespace) -> SourceTables:
    return (
        SourceTables(store.spark, arguments.data) if arguments.data else store.sources
    )


def _run_stages(
    spark: SparkSession, arguments: argparse.Namespace, config: StudyConfig
) -> None:
    run = StudyRun(
        Study.over(spark, arguments.data, config), _open_store(spark, arguments)
    )
    raw_sources = run.study.sources
    if not arguments.no_load:
        run = run.load(resume=arguments.resume or bool(arguments.stage))
    if arguments.with_deliveries:
        run = with_deliveries(run, raw_sources)
    computed = run.run(arguments.stage or STAGES, arguments.resume)
    print(f"computed: {', '.join(computed) or 'nothing'}")


def _run_delivery(
    spark: SparkSession, arguments: argparse.Namespace, config: StudyConfig
) -> None:
    store = _open_store(spark, arguments)
    run = StudyRun(Study(_resolve_sources(store, arguments), config), store).as_stored()
    print(
        json.dumps(
            collect_study_totals(
                apply_delivery(run, SourceTables(spark, arguments.delivery))
            )
        )
    )


def _run_sql(
    spark: SparkSession, arguments: argparse.Namespace, config: StudyConfig
) -> None:
    store = NamedStore(spark, arguments.study, arguments.namespace or DEFAULT_NAMESPACE)
    if not store.attach():
        raise StudyError(f"{store.folder} holds no named tables")
    if arguments.data or store.has_sources():
        store.attach_sources(_resolve_sources(store, arguments))
    _write_or_show(store.sql(arguments.statement), arguments)


def _run_query(
    spark: SparkSession, arguments: argparse.Namespace, config: StudyConfig
) -> None:
    query = catalog()[arguments.name]
    options = {"study_dir": arguments.study} | (
        {"config": config} if arguments.config or arguments.set else {}
    )
    options["namespace"] = arguments.namespace or DEFAULT_NAMESPACE
    query_params = inspect.signature(query).parameters
    result = query(
        spark,
        arguments.data,
        **{name: value for name, value in options.items() if name in query_params},
    )
    _write_or_show(result, arguments)


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, query in catalog().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    try:
        config = _load_config(arguments)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"invalid settings: {error}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortline").setLevel(logging.INFO)
    handler = {
        "run": _run_stages,
        "deliver": _run_delivery,
        "sql": _run_sql,
        "query": _run_query,
    }[arguments.command]
    try:
        handler(
            SparkSession.getActiveSession() or open_session(arguments.master),
            arguments,
            config,
        )
    except StudyError as error:
        print(f"cohortline: {error}", file=sys.stderr)
        return 1
    return 0
