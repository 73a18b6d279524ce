"""Publish logs, run the ingest stream, refresh dashboards and maintain the tiers."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logkiln.cli import batch, streams, upkeep
from logkiln.cli.options import OPTIONS, Command
from logkiln.plans.catalog import all_queries
from logkiln.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(
            SparkSession.getActiveSession() or build_session(f"logkiln {args.command}"),
            args,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logkiln", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in _discover_commands():
        subparser = subparsers.add_parser(
            command.name, help=command.help, description=command.help
        )
        subparser.set_defaults(run=command.run)
        for option in command.options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _discover_commands() -> list[Command]:
    members = (
        member
        for module in (batch, streams, upkeep)
        for member in vars(module).values()
    )
    return [member for member in members if isinstance(member, Command)]
