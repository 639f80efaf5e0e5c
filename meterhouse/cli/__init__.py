"""Command-line interface. Each command runs one job and reports success or failure to a scheduler via its exit code."""

import argparse
import logging
from collections.abc import Sequence

from meterhouse.cli import checking, loading, serving
from meterhouse.cli.command import ARGUMENTS
from meterhouse.session import build_session
from meterhouse.sources.lakehouse import Lakehouse


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterhouse", description=__doc__)
    parser.add_argument("--root", required=True, help="the lakehouse's folder")
    parser.add_argument(
        "--output",
        help="a new folder for the whole results as Parquet, in place of printing some",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arg_names in (
        loading.commands | checking.commands | serving.commands
    ).items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(command=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a month, source file, reissue, data test or audit failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    result = args.command(Lakehouse(build_session(), args.root), args)
    return 1 if result is False else 0
