"""Command-line interface with one subcommand per job. Options are generated from the job's keyword parameters."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from careatlas.operators.rules import RuleError
from careatlas.plans import (
    chains,
    cleaning,
    directory,
    enrichment,
    estimates,
    ingestion,
    merging,
    pages,
    quality,
    release,
    reporting,
    saturation,
    serving,
    territory,
)
from careatlas.session import build_session
from careatlas.sources.sinks import write_csv, write_json, write_table
from careatlas.sources.tables import Catalog, MissingInputError
from careatlas.streaming import crawl, listings, zones

_PIPELINE_MODULES = (
    pages,
    ingestion,
    enrichment,
    merging,
    cleaning,
    quality,
    chains,
    crawl,
    listings,
    zones,
)
_ANALYTICS_MODULES = (
    directory,
    serving,
    territory,
    reporting,
    saturation,
    estimates,
    release,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (*_PIPELINE_MODULES, *_ANALYTICS_MODULES)
    for name in module.__all__
}
_WRITERS = {"parquet": write_table, "json": write_json, "csv": write_csv}


def _get_job_parameters(func: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(func).parameters.values()
        if param.name not in ("spark", "data")
    ]


def _get_type_converter(annotation: Any) -> Callable[[str], Any]:
    """Return the converter for one option value. Dataclass items, such as weightings, are comma-separated numbers."""
    item_type = (get_args(annotation) or (annotation,))[0]
    if item_type is date:
        return date.fromisoformat
    return (
        (lambda text: item_type(*map(float, text.split(","))))
        if is_dataclass(item_type)
        else item_type
    )


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for param in _get_job_parameters(func):
        annotation = param.annotation
        flag = f"--{param.name.replace('_', '-')}"
        if is_dataclass(annotation):
            _add_options(parser, annotation)
        elif annotation is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=param.default
            )
        elif param.name != "output":
            nargs = "+" if get_origin(annotation) is Sequence else None
            option_kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            parser.add_argument(
                flag, type=_get_type_converter(annotation), nargs=nargs, **option_kwargs
            )


def _build_job_kwargs(args: argparse.Namespace, func: Callable) -> dict[str, Any]:
    def resolve_value(param: inspect.Parameter) -> Any:
        annotation = param.annotation
        return (
            annotation(**_build_job_kwargs(args, annotation))
            if is_dataclass(annotation)
            else getattr(args, param.name)
        )

    return {param.name: resolve_value(param) for param in _get_job_parameters(func)}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data", help="the folder of input tables")
    common.add_argument(
        "--table",
        type=_parse_key_value,
        action="append",
        default=[],
        help="NAME=PATH of a table elsewhere",
    )
    common.add_argument("--output", help="the folder to write under")
    common.add_argument(
        "--save",
        choices=_WRITERS,
        help="also write the returned rows, as OUTPUT/JOB.FORMAT",
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    parser = argparse.ArgumentParser(
        prog="careatlas",
        description="Practitioner directory and coverage jobs on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.split("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(
                name, parents=[common], help=summary, description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.save and not args.output:
        parser.error("--save needs --output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("careatlas").setLevel(logging.INFO)

    job = JOBS[args.job]
    catalog = Catalog(args.data, dict(args.table))
    try:
        result_df = job(
            build_session(args.master), catalog, **_build_job_kwargs(args, job)
        )
    except (
        MissingInputError,
        FileExistsError,
        RuleError,
        quality.GateClosedError,
    ) as error:
        print(f"careatlas: {error}", file=sys.stderr)
        return 1
    if args.save:
        _WRITERS[args.save](result_df, f"{args.output}/{args.job}.{args.save}")
    else:
        result_df.show(truncate=40)
    return 0
