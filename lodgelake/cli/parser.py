"""The options of every command."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable

from lodgelake.cli import commands
from lodgelake.offers import OFFER_RULES
from lodgelake.plans import all_plans
from lodgelake.streaming.watches import MONITOR_TABLES


def build_parser() -> ArgumentParser:
    """The parser of all commands. A command's `bulk_input` names the option whose folder sizes its shuffles."""
    parser = ArgumentParser(
        prog="lodgelake",
        description="Turn crawled hotel pages into silver and gold tables.",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.set_defaults(strict=False)
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable,
        *option_groups: Callable[[ArgumentParser], None],
        bulk_input: str = "",
    ) -> None:
        own = choices.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command, bulk_input=bulk_input)
        for add_options in option_groups:
            add_options(own)

    add(commands.run, _landing, _warehouse, _threshold, _strict, _result)
    add(
        commands.backfill,
        _landing,
        _warehouse,
        _threshold,
        _strict,
        bulk_input="landing",
    )
    add(
        commands.load_new_fields, _landing, _warehouse, _threshold, bulk_input="landing"
    )
    add(commands.stream, _landing, _warehouse, _streaming, _batch_size)
    add(commands.load_gold, _warehouse, bulk_input="warehouse")
    add(commands.load_tables, _existing_tables)
    add(commands.correct_gold, _warehouse, _result, bulk_input="warehouse")
    add(commands.catch_up, _pages, _warehouse, _threshold, bulk_input="pages")
    add(
        commands.rebuild,
        _pages,
        _warehouse,
        _threshold,
        _strict,
        _result,
        bulk_input="pages",
    )
    add(commands.record, _pages, _warehouse, _threshold, bulk_input="pages")
    add(commands.publish, _pages, _warehouse, _threshold, _result, bulk_input="pages")
    add(commands.load_star, _pages, _warehouse, bulk_input="pages")
    add(commands.quarantine, _pages, _warehouse, bulk_input="pages")
    add(commands.watch, _watched, _warehouse, _streaming)
    add(commands.compact, _warehouse, bulk_input="warehouse")
    add(commands.sweep, _warehouse, _result, bulk_input="warehouse")
    add(commands.sweep_database, _databases, _result)
    add(commands.create_tables, _warehouse)
    add(commands.load_json, _json_files, _warehouse, _threshold, _strict)
    add(commands.plan, _plans, bulk_input="data")
    return parser


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse",
        required=True,
        help="folder that holds the silver, gold and audit databases",
    )
    parser.add_argument(
        "--prefix", default="", help="put before the database names, such as 'test_'"
    )
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc"],
        help="file format of the tables",
    )


def _landing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing",
        required=True,
        help="folder in which the crawler drops its JSON files",
    )


def _pages(parser: ArgumentParser) -> None:
    parser.add_argument("--pages", required=True, help="Parquet table of crawled pages")


def _threshold(parser: ArgumentParser) -> None:
    default = OFFER_RULES.threshold
    parser.add_argument(
        "--threshold",
        type=float,
        default=default,
        help="drop columns with more nulls, in percent",
    )


def _strict(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="write nothing and exit with 1 if an input check fails",
    )


def _result(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder to save the whole result in, as Parquet, instead of showing it",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows of the result to show",
    )


def _streaming(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder from which a restart resumes"
    )
    parser.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the stream ends once it has caught up",
    )


def _batch_size(parser: ArgumentParser) -> None:
    parser.add_argument("--max-files", type=int, help="most files in one batch")


def _watched(parser: ArgumentParser) -> None:
    parser.add_argument(
        "table", choices=MONITOR_TABLES, help="the live table to keep current"
    )
    parser.add_argument(
        "--inbox",
        required=True,
        help="folder in which Parquet files of crawled pages arrive",
    )


def _databases(parser: ArgumentParser) -> None:
    parser.add_argument("databases", nargs="+", metavar="DATABASE")


def _existing_tables(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="catalog table with the silver columns"
    )
    meaning = (
        "a report (revenue, demand or rooms) and the catalog table to append it to"
    )
    parser.add_argument(
        "--into",
        type=_setting,
        action="append",
        required=True,
        metavar="REPORT=TABLE",
        help=meaning,
    )


def _json_files(parser: ArgumentParser) -> None:
    parser.add_argument(
        "files", nargs="+", help="multi-line JSON files, folders or patterns"
    )
    parser.add_argument("--table", required=True, help="silver table to overwrite")
    parser.add_argument(
        "--unnest",
        nargs="+",
        default=[],
        metavar="NAME",
        help="structs and lists to open, in order",
    )
    parser.add_argument(
        "--types", help="columns to convert, such as 'id bigint, sold_on date'"
    )
    layout = "how a date or time is written, such as sold_on=dd/MM/yyyy"
    parser.add_argument(
        "--pattern",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=PATTERN",
        help=layout,
    )
    parser.add_argument(
        "--protect",
        nargs="+",
        default=[],
        metavar="NAME",
        help="columns that are never dropped",
    )


def _plans(parser: ArgumentParser) -> None:
    names = parser.add_subparsers(required=True, dest="name", metavar="PLAN")
    for name, function in all_plans().items():
        purpose = inspect.getdoc(function)
        own = names.add_parser(
            name, help=purpose.replace("%", "%%"), description=purpose
        )
        own.add_argument(
            "--data",
            required=True,
            help="folder of exported tables, named <table>.parquet",
        )
        _result(own)


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
