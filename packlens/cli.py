"""Command-line interface that runs a job by name, with its keyword-only parameters as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from packlens import plans, streaming
from packlens.config import CIRCLES, NOVEMBER_STUDY, Study
from packlens.session import build_session
from packlens.sources.landing import Prepared, TextLanding

JOBS: Mapping[str, Callable] = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result to Parquet or show the first rows."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    source = options.pop("source")
    result_dir = options.pop("result")
    source_options = {name: options.pop(name) for name in ("ingest_dir", "kpi_dir")}
    source_options["plain"] = dict(options.pop("plain")) or None
    try:
        if "study_month" in options:
            study_args = [
                options.pop(f"study_{name}") for name in ("month", "year", "min_aon")
            ]
            options["study"] = Study(*study_args)
        if layouts_path := options.pop("layouts"):
            source_options["layouts"] = _read_settings(layouts_path)
        if source.endswith(".json"):
            source = TextLanding(_read_settings(source))
        elif "{feed}" in source:
            source = TextLanding(source)
        if any(source_options.values()):
            source = Prepared(source, **source_options)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    result_df = job(build_session(), source, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="packlens", description="Run a subscriber analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "source",
            help="folder of Parquet tables, a glob of text files with {feed} and {circle}, "
            "or a .json file that gives each feed and circle its own glob",
        )
        subparser.add_argument(
            "--plain",
            action="append",
            type=price_list,
            default=[],
            metavar="CIRCLE=PRICES",
            help="a circle's own plain talk-time prices, such as KL=10,20,50",
        )
        subparser.add_argument(
            "--layouts", help=".json file with the senders' own field layouts"
        )
        subparser.add_argument(
            "--ingest-dir", help="output of the ingest jobs, to read events from"
        )
        subparser.add_argument(
            "--kpi-dir", help="output of subscriber_kpis, to read KPI rows from"
        )
        subparser.add_argument(
            "--result", help="new folder for the returned rows, as Parquet"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def price_list(text: str) -> tuple[str, list[int]]:
    """Parse a circle and its prices from a string such as ``KL=10,20,50``."""
    circle, prices = text.split("=")
    return circle, [int(price) for price in prices.split(",") if price]


def _read_settings(path: str) -> Any:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: Any, default: Any
) -> None:
    if arg_type is Study:
        for field, value in vars(NOVEMBER_STUDY).items():
            _add_option(parser, f"study_{field}", int, value)
        return
    flag = f"--{name.replace('_', '-')}"
    if arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    is_list = get_origin(arg_type) in (Iterable, Sequence)
    if is_list:
        (arg_type,) = get_args(arg_type)
    parser.add_argument(
        flag,
        type=date.fromisoformat if arg_type is date else arg_type,
        nargs="+" if is_list else None,
        choices=CIRCLES if name in ("circle", "circles") else None,
        default=default,
        help="default: %(default)s",
    )
