"""Command-line interface. Each job is a subcommand, and its keyword-only parameters are flags."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from candlewatch.catalog import JOBS
from candlewatch.session import build_session
from candlewatch.sources.warehouse import Locations


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then save or preview its result."""
    args = build_parser().parse_args(argv)
    job = JOBS[args.job]
    locations = Locations(args.data, args.output, dict(args.table), args.settled)
    output_result(
        job(build_session(args.master), locations, **get_job_kwargs(job, args)), args
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, generating help from the job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="candlewatch", description="Pump-and-dump surveillance on Spark."
    )
    for subparser in add_commands(parser, JOBS):
        subparser.add_argument(
            "--output",
            help="folder of the tables that jobs maintain; leave out for a trial run",
        )
        subparser.add_argument(
            "--table",
            action="append",
            default=[],
            type=_parse_table_arg,
            metavar="NAME=PATH",
            help="a table that lies elsewhere",
        )
        subparser.add_argument(
            "--settled",
            action="store_true",
            help="prefer finished candles to first writes",
        )
    return parser


def add_commands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> list[argparse.ArgumentParser]:
    """Add a subcommand for each job, with common and job-specific flags, and return the subparsers."""
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the returned rows to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print when not saving",
        )
        subparser.add_argument(
            "--master", help="Spark master, when not started by spark-submit"
        )
        for option, annotation, default in _iter_job_flags(job):
            flag_kwargs = (
                {"required": True}
                if default is inspect.Parameter.empty
                else _default_kwargs(default)
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                **flag_kwargs,
                **_type_kwargs(annotation),
            )
    return list(subparsers.choices.values())


def output_result(
    result_df: DataFrame, args: argparse.Namespace, width: int = 0
) -> None:
    """Write the result to Parquet or show its first rows, truncating values to ``width`` characters if set."""
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=width)


def get_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, Any]:
    """Return the job's keyword arguments, rebuilding dataclass options such as a profile from their flags."""
    values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in vars(args).items()
    }
    kwargs = {}
    for parameter in _keyword_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                field.name: values[field.name]
                for field in dataclasses.fields(parameter.default)
            }
            kwargs[parameter.name] = dataclasses.replace(parameter.default, **fields)
        else:
            kwargs[parameter.name] = values[parameter.name]
    return kwargs


def _keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _iter_job_flags(job: Callable) -> Iterator[tuple[str, Any, Any]]:
    for parameter in _keyword_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                yield field.name, field.type, getattr(parameter.default, field.name)
        else:
            yield parameter.name, parameter.annotation, parameter.default


def _default_kwargs(value: Any) -> dict[str, Any]:
    return {"default": value, "help": "default: %(default)s"}


def _type_kwargs(annotation: Any) -> dict[str, Any]:
    if get_origin(annotation) is UnionType:
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if get_origin(annotation) is tuple:
        return {"nargs": "+", "type": get_args(annotation)[0]}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": datetime.fromisoformat if annotation is datetime else annotation}


def _parse_table_arg(text: str) -> tuple[str, str | None]:
    name, separator, path = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(
            "expected NAME=PATH, or NAME= for an input without rows"
        )
    return name, path or None
