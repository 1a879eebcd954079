"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import get_args

from slotcast.catalog import Job, discover_jobs
from slotcast.session import build_session
from slotcast.sources.tables import INPUT_NAMES, with_paths

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    float: float,
    int: int,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, master, result_dir = (
        options.pop(name) for name in ["job", "master", "result_dir"]
    )
    options["data_dir"] = with_paths(options["data_dir"], **dict(options.pop("input")))
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            overrides = {
                field.name: options.pop(field.name)
                for field in _get_numeric_fields(parameter.default)
            }
            options[parameter.name] = dataclasses.replace(
                parameter.default, **overrides
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("slotcast").setLevel(logging.INFO)
    result = job(build_session(master), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "slotcast", description="Workload analytics and forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="folder of the input tables")
    help_text = f"read one input from a Parquet or CSV file or folder of any name; one of {', '.join(INPUT_NAMES)}"
    parser.add_argument(
        "--input",
        action="append",
        default=[],
        type=named_path,
        metavar="NAME=PATH",
        help=help_text,
    )
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(settings := parameter.default):
            for field in _get_numeric_fields(settings):
                _add_option(
                    parser, field.name, field.type, getattr(settings, field.name)
                )
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)
    parser.add_argument(
        "--result-dir",
        help="new folder to save the result in as Parquet; otherwise it is previewed",
    )
    parser.add_argument("--master", help="Spark master, such as local[*]")


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif name == "month":
        help_text = f"default: {default:%Y-%m}" if default else None
        parser.add_argument(
            flag, type=year_month, default=default, metavar="YYYY-MM", help=help_text
        )
    else:
        help_text = f"default: {default}" if default else None
        parser.add_argument(
            flag,
            type=_PARSERS.get(_unwrap_optional(annotation), str),
            default=default,
            help=help_text,
        )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _get_numeric_fields(settings: object) -> list[dataclasses.Field]:
    """Return the int and float fields of a settings dataclass, which are exposed as options."""
    return [
        field
        for field in dataclasses.fields(settings)
        if _unwrap_optional(field.type) in (int, float)
    ]


def _unwrap_optional(annotation: type) -> type:
    """Return the underlying type of an optional annotation, such as `float` for `float | None`."""
    return next(iter(get_args(annotation)), annotation)


def named_path(text: str) -> tuple[str, str]:
    """Parse a NAME=PATH input argument, such as volume_history=/data/train.csv."""
    name, path = text.split("=", 1)
    if name not in INPUT_NAMES:
        raise ValueError(name)
    return name, path


def year_month(text: str) -> date:
    """Parse a YYYY-MM string, such as 2020-12, into the first day of that month."""
    return datetime.strptime(text, "%Y-%m").date()
