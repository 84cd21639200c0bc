"""Run a job by name: ``python -m holdfast training_set --data exports --store results``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from holdfast import plans
from holdfast.runtime import build_session
from holdfast.settings import DEFAULTS, Settings

# argparse settings for the keyword-only job parameters exposed as CLI options, keyed by type annotation.
_OPTIONS = {
    "Day": {"type": date.fromisoformat},
    "int": {"type": int},
    "float": {"type": float},
    "str | None": {"type": str},
    "Sequence[str]": {"nargs": "+"},
    "bool": {"action": argparse.BooleanOptionalAction},
}


def discover_jobs(
    source_param: str = "data_dir",
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``holdfast.plans`` that take ``spark``, then the parameter ``source_param`` names."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, "holdfast.plans.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", source_param]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing supported keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Churn and retention jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    data_jobs = discover_jobs()
    for name, job in sorted((data_jobs | discover_jobs("store")).items()):
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.set_defaults(job=job)
        if name in data_jobs:
            subparser.add_argument(
                "--data",
                dest="data_dir",
                required=True,
                help="folder of the raw tables or an export",
            )
            _add_settings_arguments(subparser)
        else:
            subparser.add_argument(
                "--store", required=True, help="folder of the stored results"
            )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; default: print its first rows",
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY and param.annotation in _OPTIONS:
                option = f"--{param.name.replace('_', '-')}"
                subparser.add_argument(
                    option, default=param.default, **_OPTIONS[param.annotation]
                )
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("settings").add_argument
    iso_date = date.fromisoformat
    add("--today", type=iso_date, default=date.today(), help="default: the system date")
    add("--snapshot-cap", type=iso_date, help="latest snapshot date; default: today")
    add(
        "--history-start",
        type=iso_date,
        default=DEFAULTS.history_start,
        help="first day of daily and monthly series",
    )
    add(
        "--time-format",
        action="append",
        default=[],
        help="a further Spark time pattern, such as 'yyyy-MM-dd HH:mm'",
    )
    add(
        "--csv-null-token",
        action="append",
        default=[],
        help="a CSV value that means null, such as NA",
    )
    add(
        "--top-share",
        type=float,
        default=DEFAULTS.top_share,
        help="share of members who count as the riskiest",
    )
    add(
        "--list-size",
        type=int,
        default=DEFAULTS.outreach.size,
        help="members on a contact list",
    )


def _pop_settings(options: dict) -> Settings:
    today = options.pop("today")
    return Settings(
        today=today,
        snapshot_cap=options.pop("snapshot_cap") or today,
        history_start=options.pop("history_start"),
        extra_time_formats=tuple(options.pop("time_format")),
        csv_null_tokens=tuple(options.pop("csv_null_token")),
        top_share=options.pop("top_share"),
        outreach=replace(DEFAULTS.outreach, size=options.pop("list_size")),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the session provided by ``spark-submit``, falling back to a local session."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    if "data_dir" in options:
        options["settings"] = _pop_settings(options)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"holdfast: {exc}") from exc
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
