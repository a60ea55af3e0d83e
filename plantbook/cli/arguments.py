"""Command-line argument parsing."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from plantbook.cli import commands
from plantbook.reminders.outbox import Sender
from plantbook.reports import discover_queries, warehouse_reports
from plantbook.settings import HORIZON_DAYS, THROTTLE_DAYS
from plantbook.sources.delimited import TextFormat
from plantbook.sources.schemas import SCHEMAS

_STREAMS = (
    "movements",
    "stock-balances",
    "documents",
    "monthly-sales",
    "due-times",
    "completion-windows",
    "throttle",
)
_OUTCOMES_HELP = (
    "the mail relay's Parquet table of message_id, reported_at and delivered"
)


def parse_args(argv: Sequence[str] | None) -> Namespace:
    """Parse the arguments, setting `command` to the handler and `as_of` to the run time as a naive local datetime."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "mode", None) == "owner" and (
        options.to or options.cc or options.bcc
    ):
        parser.error("--to, --cc and --bcc need --mode static")
    run_time = options.as_of or datetime.now(options.zone).replace(microsecond=0)
    options.as_of = (
        run_time.astimezone(options.zone).replace(tzinfo=None)
        if run_time.tzinfo
        else run_time
    )
    return options


def _build_parser() -> ArgumentParser:
    root_parser = ArgumentParser(
        prog="plantbook", description="Warehouse and maintenance jobs on Spark."
    )
    subparsers = root_parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *arg_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        parser.set_defaults(command=command)
        for add_group in arg_groups:
            add_group(parser)
        return parser

    add_command(
        "daily",
        commands.daily,
        _add_write_args,
        _add_horizon_arg,
        _add_delivery_args,
        _add_catalog_arg,
        _add_dry_run_arg,
    )
    add_command(
        "send",
        commands.send,
        _add_write_args,
        _add_horizon_arg,
        _add_delivery_args,
        _add_dry_run_arg,
    )
    add_command("due", commands.due, _add_read_args, _add_horizon_arg)
    add_command("history", commands.history, _add_read_args).add_argument(
        "task_ids", type=int, nargs="*"
    )
    add_command(
        "set-up",
        commands.set_up,
        _add_write_args,
        _add_baseline_dates_arg,
        _add_due_view_arg,
    )
    add_command(
        "take-in",
        commands.take_in,
        _add_write_args,
        _add_baseline_dates_arg,
        _add_due_view_arg,
    )
    add_command(
        "refresh-documents",
        commands.refresh_documents,
        _add_write_args,
        _add_catalog_arg,
    ).set_defaults(dry_run=False)
    add_command(
        "write-back",
        commands.write_back,
        _add_database_arg,
        _add_target_arg,
        _add_common_args,
    )
    add_command(
        "extract", commands.copy_database, _add_database_arg, _add_common_args
    ).add_argument("folder")
    add_command("log-outcomes", commands.log_outcomes, _add_write_args).add_argument(
        "outcomes", help=_OUTCOMES_HELP
    )
    add_command("sql", commands.sql, _add_read_args).add_argument("statement")
    add_command("superseded", commands.superseded, _add_common_args, _add_target_arg)

    mark_done_parser = add_command("mark-done", commands.mark_done, _add_write_args)
    mark_done_parser.add_argument("task_ids", type=int, nargs="+")
    mark_done_parser.add_argument(
        "--operator", type=int, help="id of the operator who did them"
    )
    mark_done_parser.add_argument("--notes")
    mark_done_parser.add_argument(
        "--batch", help="a name under which a repeated command is applied only once"
    )

    refresh_parser = add_command(
        "refresh", commands.refresh, _add_write_args, _add_catalog_arg, _add_dry_run_arg
    )
    refresh_parser.add_argument(
        "--strict",
        action="store_true",
        help="publish only if no key is null or repeated",
    )

    load_text_parser = add_command("load-text", commands.load_text, _add_write_args)
    load_text_parser.add_argument("table", choices=SCHEMAS, metavar="table")
    load_text_parser.add_argument("folder")
    load_text_parser.add_argument("--delimiter", default=TextFormat().delimiter)
    load_text_parser.add_argument("--date-pattern", default=TextFormat().date_pattern)

    follow_parser = add_command("follow", commands.follow, _add_write_args)
    follow_parser.add_argument("job", choices=_STREAMS)
    follow_parser.add_argument(
        "--feed",
        required=True,
        help="folder with a subfolder of arriving files per table",
    )
    follow_parser.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; else catch up and stop',
    )

    _add_report_subcommands(add_command("report", commands.report))
    return root_parser


def _add_report_subcommands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="name")
    warehouse_report_names = warehouse_reports()
    for name, query in discover_queries().items():
        report_parser = subparsers.add_parser(
            name, help=query.__doc__.partition("\n")[0], description=query.__doc__
        )
        report_parser.set_defaults(query=query, warehouse=None)
        source_group = report_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--source", help="folder of Parquet exports")
        if name in warehouse_report_names:
            source_group.add_argument(
                "--warehouse",
                metavar="STORE",
                help="read the published warehouse instead",
            )
        _add_target_arg(report_parser, required=False)
        _add_common_args(report_parser)


def _parse_timezone(name: str) -> ZoneInfo:
    try:
        return ZoneInfo(name)
    except ZoneInfoNotFoundError as error:
        raise ArgumentTypeError(f"unknown time zone {name!r}") from error


def _add_common_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="local run time; by default now in --zone",
    )
    parser.add_argument(
        "--zone",
        type=_parse_timezone,
        default="Europe/Rome",
        help="the plant's time zone",
    )
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of listing it",
    )
    parser.add_argument(
        "--preview",
        type=int,
        metavar="ROWS",
        help="list only the first rows, and count them all",
    )


def _add_target_arg(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--target", required=required, help="folder of the store that the jobs write"
    )


def _add_read_args(parser: ArgumentParser, needs_target: bool = False) -> None:
    parser.add_argument("--source", required=True, help="folder of Parquet exports")
    _add_target_arg(parser, needs_target)
    _add_common_args(parser)


def _add_write_args(parser: ArgumentParser) -> None:
    _add_read_args(parser, needs_target=True)


def _add_catalog_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--catalog",
        metavar="DATABASE",
        help="also publish the warehouse as permanent views there",
    )


def _add_due_view_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--catalog",
        metavar="DATABASE",
        help="serve the due times there, as a permanent view",
    )


def _add_baseline_dates_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--baseline-dates",
        help="Parquet table of task_id and the fixed_date of that task's baseline",
    )


def _add_database_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "database",
        type=Path,
        help="JSON file with the fields of sources.database.Database",
    )


def _add_dry_run_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--dry-run", action="store_true", help="write nothing")


def _add_horizon_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--within", type=int, default=HORIZON_DAYS, help="days ahead that count as due"
    )


def _add_delivery_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--throttle",
        type=int,
        default=THROTTLE_DAYS,
        help="days before a reminder may repeat",
    )
    parser.add_argument(
        "--mode",
        choices=("owner", "static"),
        default="owner",
        help="remind owners or a fixed list",
    )
    for field in ("to", "cc", "bcc"):
        parser.add_argument(
            f"--{field}", default="", help="comma-separated addresses, in static mode"
        )
    parser.add_argument("--sender", default=Sender().address)
    parser.add_argument("--sender-name", default="")
    parser.add_argument("--reply-to")
    parser.add_argument(
        "--outcomes", help=f"{_OUTCOMES_HELP}; only what it confirms is logged"
    )
