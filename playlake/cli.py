"""The command line: run a playbook, a single step, or one of the jobs over the lake's tables."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from playlake.functions.paths import (
    CLEANING,
    FOLDER_NAMES_BY_TITLE,
    LOAD,
    MODEL_TITLES,
    VISUALIZE,
)
from playlake.learning.algorithms import algorithm_names
from playlake.plans import jobs
from playlake.plans.runner import AnalysisFailed, AnalysisResult, run_analysis
from playlake.plans.store import Store
from playlake.session import build_session
from playlake.sources.folders import write_folder

# The token comes from the environment, because arguments show up in process listings and cluster logs.
TOKEN_ENV_VAR = "PLAYLAKE_TOKEN"

_MAX_CHART_ROWS = 200
_PACKAGES = (
    "plans",
    "bulk",
    "sources",
    "operators",
    "learning",
    "views",
    "records",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"playlake.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playlake").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (AnalysisFailed, FileNotFoundError, ValueError) as error:
        print(f"playlake: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, needs_store: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler, title=name)
        if needs_store:
            subparser.add_argument(
                "--store",
                required=True,
                help="root folder of data, records and messages",
            )
            subparser.add_argument(
                "--identifiers",
                nargs="*",
                default=[],
                help="columns that are no model's features",
            )
        return subparser

    def add_step_command(title: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = add_command(
            title, handler, f"run one {title} step from folder to folder"
        )
        subparser.add_argument(
            "input", help="a folder of the store, or an absolute path or URI"
        )
        subparser.add_argument(
            "output",
            help=f"<database>/analysis-<analysis>/{FOLDER_NAMES_BY_TITLE[title]}-<step>",
        )
        return subparser

    run_parser = add_command(
        "run", _run, f"run a playbook whose token equals ${TOKEN_ENV_VAR}"
    )
    run_parser.add_argument("playbook", type=Path, help="JSON file")
    run_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the steps that an earlier attempt finished",
    )
    run_parser.add_argument(
        "--lenient",
        action="store_true",
        help="replace an unknown algorithm by a default",
    )

    add_step_command(LOAD, _load).add_argument(
        "--schema", type=json.loads, help="JSON object from column to SQL type"
    )
    cleaning_parser = add_step_command(CLEANING, _clean)
    cleaning_parser.add_argument(
        "--max-shrink", type=float, help="largest share of rows that may be lost"
    )
    cleaning_parser.add_argument(
        "--json-schema",
        type=json.loads,
        help="JSON schema that columns are converted to",
    )
    for title in MODEL_TITLES:
        model_parser = add_step_command(title, _model)
        model_parser.add_argument("--algorithm", choices=algorithm_names(title))
        model_parser.add_argument(
            "--column",
            help="the target; for clustering, a column to keep out of the features",
        )
        model_parser.add_argument(
            "--options",
            type=json.loads,
            default={},
            help="JSON object of model options",
        )

    visualize_parser = add_command(
        VISUALIZE, _visualize, "write and show the chart tables of a step folder"
    )
    visualize_parser.add_argument("folder")
    visualize_parser.add_argument(
        "--kind",
        required=True,
        choices=FOLDER_NAMES_BY_TITLE,
        help="the job that wrote the folder",
    )
    visualize_parser.add_argument("--column")

    add_command(
        "jobs", _list_jobs, "list the jobs over the lake's tables", needs_store=False
    )
    job_parser = add_command(
        "job", _run_job, "run a job over the lake's tables", needs_store=False
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument(
        "--tables", required=True, help="folder of the lake's tables"
    )
    job_parser.add_argument(
        "--output",
        help="folder for the result and all else that the job writes; else rows are shown",
    )
    return parser


def _get_token() -> str:
    if not os.environ.get(TOKEN_ENV_VAR):
        raise ValueError(f"set {TOKEN_ENV_VAR} to the token that playbooks must carry")
    return os.environ[TOKEN_ENV_VAR]


def _create_store(arguments: argparse.Namespace) -> Store:
    return Store(build_session(), arguments.store, arguments.identifiers)


def _run(arguments: argparse.Namespace) -> None:
    playbook_json = arguments.playbook.read_text(encoding="utf-8")
    token = _get_token()
    options = {"resume": arguments.resume, "lenient": arguments.lenient, "charts": True}
    try:
        _print_steps(
            run_analysis(_create_store(arguments), playbook_json, token, **options)
        )
    except AnalysisFailed as error:
        _print_steps(error.result)
        raise


def _print_steps(result: AnalysisResult) -> None:
    for step, outcome in result.steps.items():
        print(
            f"{step:>4}  {outcome.title!s:<15} {outcome.status:<8} {outcome.dir_path or ''}".rstrip()
        )


def _load(arguments: argparse.Namespace) -> None:
    jobs.load_step(
        _create_store(arguments), arguments.input, arguments.output, arguments.schema
    )


def _clean(arguments: argparse.Namespace) -> None:
    cleaning_args = (arguments.max_shrink, arguments.json_schema)
    jobs.cleaning_step(
        _create_store(arguments), arguments.input, arguments.output, *cleaning_args
    )


def _model(arguments: argparse.Namespace) -> None:
    model_args = (
        arguments.title,
        arguments.algorithm,
        arguments.input,
        arguments.output,
        arguments.column,
    )
    jobs.model_step(_create_store(arguments), *model_args, **arguments.options)


def _visualize(arguments: argparse.Namespace) -> None:
    for name, chart_df in jobs.chart_step(
        _create_store(arguments), arguments.folder, arguments.kind, arguments.column
    ).items():
        print(name)
        chart_df.orderBy(*chart_df.columns[:2]).show(_MAX_CHART_ROWS, truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, function in discover_jobs().items():
        print(f"{name:<30}{inspect.getdoc(function).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.name]
    parameters = inspect.signature(job).parameters
    job_kwargs = {"output_dir": arguments.output} if "output_dir" in parameters else {}
    if "token" in parameters:
        job_kwargs["token"] = _get_token()
    result_df = job(build_session(), arguments.tables, **job_kwargs)
    if arguments.output:
        write_folder(result_df, f"{arguments.output}/result")
    else:
        result_df.show(truncate=40)
