"""Shared CLI utilities: argument definitions, command registration and result output."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from meterhouse.months import Month
from meterhouse.plans.marts import REPORTS
from meterhouse.plans.predictors import PREDICTORS
from meterhouse.sources.compaction import TARGET_FILE_BYTES
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.streaming import STREAMS
from meterhouse.streaming.job import MAX_FILES_PER_TRIGGER

MAX_DISPLAY_ROWS = 100

ARGUMENTS = {
    "month": {"type": Month.parse, "help": "the month, as YYYY-MM"},
    "months": {
        "type": Month.parse,
        "nargs": "*",
        "help": "only these months and their neighbours, as YYYY-MM",
    },
    "first": {"type": Month.parse, "help": "the first month, as YYYY-MM"},
    "last": {"type": Month.parse, "help": "the last month, as YYYY-MM"},
    "day": {
        "type": date.fromisoformat,
        "help": "the first day of the week, as YYYY-MM-DD",
    },
    "reports": {
        "nargs": "+",
        "choices": sorted(REPORTS),
        "metavar": "REPORT",
        "help": "any of %(choices)s",
    },
    "job": {"choices": sorted(STREAMS)},
    "model": {"choices": sorted(PREDICTORS)},
    "database": {
        "help": "a database of Spark's catalog, which is made if it is absent"
    },
    "statement": {"help": "a Spark SQL query"},
    "trip_ids": {"nargs": "+", "metavar": "TRIP_ID", "help": "ids from the fact table"},
    "--landing": {"required": True, "help": "the folder that files are delivered to"},
    "--zones": {"required": True, "help": "the zone list's CSV file"},
    "--issues": {
        "required": True,
        "help": "Parquet with raw trips, their batch and an issue_no",
    },
    "--settings": {"required": True, "help": "a settings file with the proposed rules"},
    "--json": {"required": True, "help": "the file with the earlier attempts"},
    "--to": {"required": True, "help": "a folder that doesn't exist yet"},
    "--inbox": {"required": True, "help": "the folder that Parquet files arrive in"},
    "--every": {
        "help": "keep running and look this often, like '1 minute'; otherwise catch up and stop"
    },
    "--max-files": {
        "type": int,
        "default": MAX_FILES_PER_TRIGGER,
        "help": "the most files in one portion",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size of file to aim for",
    },
    "--force": {
        "action": "store_true",
        "help": "take each month's newest issue even if it lacks days",
    },
    "--test-all-months": {
        "action": "store_true",
        "help": "test the whole history and not just this month",
    },
}

# A command signals failure by returning False.
Command = Callable[[Lakehouse, Namespace], bool | None]


class CommandRegistry(dict[Command, tuple[str, ...]]):
    """Map command functions to their `ARGUMENTS` keys. Each subcommand is named after its function."""

    def taking(self, *arg_names: str) -> Callable[[Command], Command]:
        def register(command: Command) -> Command:
            self[command] = arg_names
            return command

        return register


def show(args: Namespace, **results: DataFrame) -> None:
    """Print the first rows of each result or, with `--output`, write it as Parquet to a subdirectory named after it."""
    for name, df in results.items():
        if args.output:
            df.write.parquet(f"{args.output}/{name}")
            print(f"Wrote {args.output}/{name}")
        else:
            df.show(MAX_DISPLAY_ROWS, truncate=False)
