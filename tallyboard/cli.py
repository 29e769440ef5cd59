"""Command-line interface: ``tallyboard COMMAND --option VALUE ...``.

Each job and report in the catalog is a subcommand, with options derived from its parameters.
"""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from types import UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyboard import catalog
from tallyboard.sources.database import WRITE_MODES, Database
from tallyboard.sources.parquet import ParquetTable
from tallyboard.sources.scratch import remove_scratch
from tallyboard.sources.splits import Split
from tallyboard.sources.tables import Location, Table
from tallyboard.streaming.runs import Run
from tallyboard.streaming.sink import LiveTable

# Read the password from the environment, since CLI arguments are visible in the process list.
PASSWORD_ENV_VAR = "TALLYBOARD_DB_PASSWORD"

DB_PREFIX = "db:"

_HELP = {
    Location: f"a folder of NAME.parquet tables, or {DB_PREFIX} for the database",
    Table: f"a Parquet path, or {DB_PREFIX}NAME for a database table",
    ParquetTable: "a Parquet folder",
    LiveTable: "a folder that this job alone writes to",
    DataFrame: "a Parquet folder, read as a stream",
    timedelta: "minutes",
    Mapping: "a JSON object",
    Sequence: "a JSON list",
}

_PARSERS = {
    int: int,
    float: float,
    timedelta: lambda minutes: timedelta(minutes=float(minutes)),
    Mapping: json.loads,
    Sequence: json.loads,
}


def main(argv: Sequence[str] | None = None, offered: Sequence[Callable] = ()) -> None:
    """Run a command and write its result to ``--output``, or print the first rows if unset.

    ``offered`` lists the functions to expose as commands and defaults to the full catalog.
    """
    args = _build_parser(
        offered or (*catalog.JOBS, *catalog.discover_reports().values())
    ).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.getOrCreate()
    try:
        params = inspect.signature(args.command).parameters.values()
        result = args.command(
            *(_resolve_argument(spark, args, param) for param in params)
        )
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif args.output:
            _resolve_table(spark, args, args.output).write(result, args.output_mode)
        else:
            result.show()
    except (ValueError, AnalysisException) as error:
        raise SystemExit(f"tallyboard: {error}") from error
    finally:
        remove_scratch()


def _build_parser(offered: Sequence[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyboard", description="Work-tracker jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in offered:
        description = inspect.getdoc(command).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_command_arguments(
            subparsers.add_parser(
                command.__name__, help=summary, description=description
            ),
            command,
        )
    return parser


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    signature = inspect.signature(command)
    for param in signature.parameters.values():
        if _get_option_type(param) not in (SparkSession, Run, Callable):
            _add_option(parser, param)

    if signature.return_annotation is StreamingQuery:
        stream_group = parser.add_argument_group("stream")
        stream_group.add_argument(
            "--checkpoint", required=True, help="a shared folder to resume from"
        )
        stream_group.add_argument(
            "--every", help="such as '1 minute'; without it, catch up and end"
        )
        stream_group.add_argument("--files-per-batch", type=int)
    else:
        result_group = parser.add_argument_group("result")
        result_group.add_argument("--output", help=_HELP[Table])
        result_group.add_argument("--output-mode", choices=WRITE_MODES, default="error")

    db_group = parser.add_argument_group(
        "database", f"The password is in ${PASSWORD_ENV_VAR}."
    )
    db_group.add_argument("--db-url", help="the JDBC address")
    db_group.add_argument("--db-user")
    db_group.add_argument(
        "--db-timeout", type=int, default=Database.timeout, help="seconds"
    )
    db_group.add_argument("--db-move-timeout", type=int, default=Database.move_timeout)
    db_group.add_argument("--db-connections", type=int, default=Database.connections)
    db_group.add_argument("--db-attempts", type=int, default=Database.max_attempts)
    db_group.add_argument(
        "--db-wait", action="store_true", help="pause between attempts"
    )
    db_group.add_argument(
        "--db-splits", type=json.loads, default={}, help='{"TABLE": "COLUMN"}'
    )
    db_group.add_argument(
        "--db-options", type=json.loads, default={}, help=_HELP[Mapping]
    )


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    option_type = _get_option_type(param)
    if option_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=param.default
        )
    elif param.default is param.empty:
        parser.add_argument(
            flag,
            type=_PARSERS.get(option_type),
            required=True,
            help=_HELP.get(option_type),
        )
    else:
        help_text = f"{_HELP.get(option_type, '')} (default: %(default)s)"
        parser.add_argument(
            flag, type=_PARSERS.get(option_type), default=param.default, help=help_text
        )


def _get_option_type(param: inspect.Parameter) -> object:
    """Return the option's type without type arguments, using the first member of a union."""
    annotation = param.annotation
    if annotation == Location:
        return annotation
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    return get_origin(annotation) or annotation


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, param: inspect.Parameter
):
    option_type = _get_option_type(param)
    if option_type is SparkSession:
        return spark
    if option_type is Run:
        return Run(args.checkpoint, args.every)
    if option_type is Callable:
        return param.default
    value = getattr(args, param.name)
    if option_type == Location:
        return _build_database(args) if value == DB_PREFIX else value
    if option_type is Table:
        return _resolve_table(spark, args, value)
    if option_type is DataFrame:
        return ParquetTable(spark, value).read_stream(args.files_per_batch)
    return (
        option_type(spark, value) if option_type in (ParquetTable, LiveTable) else value
    )


def _resolve_table(spark: SparkSession, args: argparse.Namespace, name: str) -> Table:
    if name.startswith(DB_PREFIX):
        return _build_database(args).table(spark, name.removeprefix(DB_PREFIX))
    return ParquetTable(spark, name)


def _build_database(args: argparse.Namespace) -> Database:
    if not args.db_url:
        raise ValueError(f"a name that starts with {DB_PREFIX} needs --db-url")
    return Database(
        args.db_url,
        args.db_user,
        os.environ.get(PASSWORD_ENV_VAR),
        timeout=args.db_timeout,
        move_timeout=args.db_move_timeout,
        connections=args.db_connections,
        splits={table: Split(column) for table, column in args.db_splits.items()},
        max_attempts=args.db_attempts,
        wait=args.db_wait,
        options=args.db_options,
    )
