"""Command-line interface for running a predefined job."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from types import ModuleType
from typing import Any

from quayside.plans.catalog import MODULES, jobs
from quayside.runtime import build_session
from quayside.sources.store import Store


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    args = _build_parser(modules).parse_args(argv)
    job = jobs(modules)[args.job]
    options = dict(args.options)
    spark = build_session(args.master)
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, args.data, out_dir=args.out, **options)
    else:
        result = (
            Store(spark, args.out)
            .replace(result=job(spark, args.data, **options))
            .read("result")
        )
    result.show(args.show)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Run one job and store what it produces."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--out", required=True, help="the folder to commit the output to"
        )
        subparser.add_argument(
            "--master", help="a Spark master URL, where spark-submit does not give one"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=10,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--set",
            dest="options",
            action="append",
            default=[],
            type=_parse_option,
            metavar="NAME=VALUE",
            help="a further argument of the job, as JSON or plain text",
        )
    return parser


def _parse_option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
