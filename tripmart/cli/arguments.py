"""CLI subcommand and argument definitions."""

from __future__ import annotations

import argparse
import datetime as dt
import re
from collections.abc import Callable

from tripmart.cli import commands
from tripmart.functions.clock import parse_day
from tripmart.models.demand import HALF_LIFE_DAYS
from tripmart.plans.daily import DEFAULT_LAG_DAYS
from tripmart.plans.loading import LOAD_MODES


def _parse_day_arg(text: str) -> dt.date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _parse_count(text: str) -> int:
    if not re.fullmatch("[0-9]{1,18}", text):
        raise argparse.ArgumentTypeError(
            f"not a whole number of zero or more: {text!r}"
        )
    return int(text)


def _parse_row_cap(text: str) -> int | None:
    return None if text == "none" else _parse_count(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"not of the form KEY=VALUE: {text!r}")
    return key, value


# Options without a default are required unless the subcommand marks them as optional.
_ARGUMENTS = {
    "name": dict(choices=commands.REPORTS, metavar="NAME", help="one of: %(choices)s"),
    "model": dict(choices=commands.MODELS),
    "job": dict(choices=commands.STREAMS),
    "--source": dict(help="the trips: a table name, or a path containing a slash"),
    "--source-format": dict(
        default=None,
        help="table, lake, or any Spark format (default: table or parquet)",
    ),
    "--source-option": dict(
        default=[],
        type=_parse_key_value,
        action="append",
        help="a reader option, KEY=VALUE",
    ),
    "--updates": dict(help="the update feed: a table name or a Parquet path"),
    "--runs": dict(help="the load requests: a table name or a Parquet path"),
    "--train-on": dict(help="the trips to learn from: a table name or a Parquet path"),
    "--lake-root": dict(help="the lake's path or URI"),
    "--buckets-root": dict(help="the folder that holds one lake per bucket"),
    "--target-root": dict(help="where the job writes"),
    "--quarantine-root": dict(help="where rejected rows go, outside the lake"),
    "--set-aside-root": dict(help="where unusable updates go, outside the lake"),
    "--table": dict(help="the external table, as [[catalog.]database.]table"),
    "--day": dict(type=_parse_day_arg, help="a UTC day, YYYY-MM-DD"),
    "--days": dict(
        default=None,
        type=_parse_day_arg,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="read only these UTC days",
    ),
    "--run-date": dict(type=_parse_day_arg, help="the date of the run, YYYY-MM-DD"),
    "--lag-days": dict(
        default=DEFAULT_LAG_DAYS,
        type=_parse_count,
        help="days to look back (default: %(default)s)",
    ),
    "--row-cap": dict(
        default=None,
        type=_parse_row_cap,
        help="load only so many of the earliest trips (default: none)",
    ),
    "--mode": dict(
        default=LOAD_MODES[0],
        choices=LOAD_MODES,
        help="replace the day (default) or add to it",
    ),
    "--dry-run": dict(
        default=False,
        action="store_true",
        help="say what would happen and change nothing",
    ),
    "--deep": dict(
        default=False,
        action="store_true",
        help="decode every page, not only the footers",
    ),
    "--open-all": dict(
        default=False,
        action="store_true",
        help="open every file and store nothing in the lake",
    ),
    "--before": dict(
        type=_parse_day_arg, help="months that ended before this UTC day are closed"
    ),
    "--half-life-days": dict(
        default=HALF_LIFE_DAYS,
        type=_parse_count,
        help="0 weighs all alike (default: %(default)s)",
    ),
    "--landing": dict(help="the folder in which new Parquet files arrive"),
    "--checkpoint": dict(help="the stream's checkpoint folder; keep it to resume"),
    "--interval": dict(
        default=None,
        help="such as '1 minute'; without it the stream stops once caught up",
    ),
    "--output": dict(
        default=None, help="store the whole result as Parquet at this new path"
    ),
    "--show": dict(
        default=50,
        type=_parse_count,
        help="rows to print without --output (default: %(default)s)",
    ),
}

_SOURCE_ARGS = ("--source", "--source-format", "--source-option")
_SOURCE_DAYS_ARGS = (*_SOURCE_ARGS, "--days")
_TABLE_ARGS = ("--table",)
_RESULT_ARGS = ("--output", "--show")
_REPAIR_ARGS = ("--lake-root", "--target-root", "--quarantine-root", *_RESULT_ARGS)
_STREAM_ARGS = ("--landing", "--target-root", "--checkpoint", "--interval")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `run` to its handler."""
    parser = argparse.ArgumentParser(
        prog="tripmart", description="Load, maintain and analyse a lake of trips."
    )
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add(
        name: str, handler: Callable, *arguments: str, optional: tuple[str, ...] = ()
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, *optional):
            options = _ARGUMENTS[argument]
            if (
                argument.startswith("--")
                and "default" not in options
                and argument not in optional
            ):
                options = {**options, "required": True}
            subparser.add_argument(argument, **options)

    add(
        "extract",
        commands.extract,
        *_SOURCE_ARGS,
        "--lake-root",
        "--day",
        "--row-cap",
        "--mode",
        optional=_TABLE_ARGS,
    )
    add(
        "daily",
        commands.run_daily,
        *_SOURCE_ARGS,
        "--lake-root",
        "--table",
        "--run-date",
        "--lag-days",
        "--row-cap",
    )
    add(
        "backfill",
        commands.backfill,
        *_SOURCE_DAYS_ARGS,
        "--lake-root",
        optional=("--quarantine-root", *_TABLE_ARGS),
    )
    add(
        "catch-up",
        commands.catch_up,
        *_SOURCE_ARGS,
        "--lake-root",
        *_RESULT_ARGS,
        optional=_TABLE_ARGS,
    )
    add(
        "sync",
        commands.sync,
        *_SOURCE_ARGS,
        "--lake-root",
        *_RESULT_ARGS,
        optional=_TABLE_ARGS,
    )
    add(
        "replay-runs",
        commands.replay_runs,
        "--runs",
        *_SOURCE_ARGS,
        "--buckets-root",
        *_RESULT_ARGS,
    )
    add(
        "preview-merge",
        commands.preview_merge,
        "--updates",
        "--lake-root",
        *_RESULT_ARGS,
    )
    add(
        "merge",
        commands.merge,
        "--updates",
        "--lake-root",
        "--set-aside-root",
        optional=_TABLE_ARGS,
    )
    add(
        "refresh-reports",
        commands.refresh_reports,
        *_SOURCE_ARGS,
        "--updates",
        "--target-root",
    )
    add("validate", commands.validate, "--lake-root", "--deep", "--output")
    add(
        "register",
        commands.register,
        "--table",
        "--lake-root",
        "--dry-run",
        "--open-all",
        "--output",
    )
    add("inventory", commands.inventory, "--lake-root", *_RESULT_ARGS)
    add("health", commands.check_health, "--lake-root", *_RESULT_ARGS)
    add(
        "reconcile",
        commands.reconcile,
        *_SOURCE_DAYS_ARGS,
        "--lake-root",
        *_RESULT_ARGS,
    )
    add(
        "archive",
        commands.archive,
        "--lake-root",
        "--target-root",
        "--before",
        optional=_TABLE_ARGS,
    )
    add("repair", commands.repair, *_REPAIR_ARGS, optional=_TABLE_ARGS)
    add("compact", commands.compact, "--lake-root", "--target-root", *_RESULT_ARGS)
    add("drop-rerun-copies", commands.drop_rerun_copies, *_REPAIR_ARGS)
    add("repair-misplaced", commands.repair_misplaced, *_REPAIR_ARGS)
    add("conform-types", commands.conform_types, *_REPAIR_ARGS)
    add("report", commands.report, "name", *_SOURCE_DAYS_ARGS, *_RESULT_ARGS)
    add(
        "estimate-trips",
        commands.estimate_trips,
        *_SOURCE_DAYS_ARGS,
        "--target-root",
        *_RESULT_ARGS,
    )
    add(
        "forecast",
        commands.forecast,
        *_SOURCE_ARGS,
        "--day",
        "--half-life-days",
        *_RESULT_ARGS,
    )
    add(
        "predict", commands.predict, "model", "--train-on", *_SOURCE_ARGS, *_RESULT_ARGS
    )
    add("stream", commands.stream, "job", *_STREAM_ARGS)
    add("close-hours", commands.close_hours, "--target-root")
    add(
        "stream-merge",
        commands.stream_merge,
        *_SOURCE_ARGS,
        *_STREAM_ARGS,
        "--set-aside-root",
    )
    return parser
