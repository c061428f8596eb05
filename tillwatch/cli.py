"""Command-line interface. Each command's options are derived from its function's signature."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.catalog import COMMANDS, JOBS
from tillwatch.forecasting.network import TrainingSettings
from tillwatch.forecasting.stores import ModelStore
from tillwatch.forecasting.training import QUICK_TRAINING
from tillwatch.session import build_session
from tillwatch.sources.csv_files import publish_csv
from tillwatch.sources.database import Database
from tillwatch.sources.stored import TransactionalTable
from tillwatch.sources.tables import InputTables
from tillwatch.streaming.runs import read_payment_stream


def moment(text: str) -> datetime:
    """Parse ``2023-03-01``, ``2023-03-01 10:20``, ``01-March-2023`` or ``now``."""
    if text == "now":
        return datetime.now().replace(microsecond=0)
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return datetime.strptime(text, "%d-%B-%Y")


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


# Type and help text of the options whose parsed values are passed through unchanged.
SIMPLE_OPTIONS = {
    "folder": (str, "folder to read: CSV files, or the output of another job"),
    "query": (str, "Spark SQL, such as SELECT count(*) FROM {merchants}"),
    "statement": (str, "SELECT statement in the database's own SQL"),
    "key_column": (str, "the statement's numeric key, by which the read is divided"),
    "arrival_column": (str, "the statement's column that says when a row was recorded"),
    "store": (str, "output of a training job"),
    "state": (str, "output folder of the refresh, whose history each run builds on"),
    "keep": (int, "number of commits that must stay readable"),
    "months_per_wave": (
        int,
        "months to finish at a time, if not by the size of the lake",
    ),
    "epochs_per_commit": (int, "epochs between two commits"),
    "start": (moment, "first time to include"),
    "end": (moment, "first time to leave out"),
    "clock": (moment, "the time to treat as now"),
    "train_until": (moment, "last bucket to train on"),
    "live_from": (moment, "when operational payments take over from the lake"),
    "first_day": (moment, "first day that is a load of its own"),
    "origins": (
        lambda text: [date.fromisoformat(day) for day in text.split(",")],
        "list of days",
    ),
    "n_runs": (int, "number of missed refreshes"),
    "runs_per_commit": (int, "refreshes to make up for between two commits"),
    "n_clusters": (int, "number of clusters"),
    "files_per_batch": (int, "most files to take in one batch"),
    "every": (minutes, "keep running and trigger every so many minutes"),
}
TRAINING_OPTIONS = {
    "epochs": int,
    "batch_size": int,
    "learning_rate": float,
    "seed": int,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a SparkSession if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    spark = spark or build_session()
    function = COMMANDS[args.command]
    parameters = inspect.signature(function).parameters.values()
    result = function(
        *[_resolve_argument(parameter, args, spark) for parameter in parameters]
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif function not in JOBS and args.csv:
        publish_csv(result, args.output, byte_order_mark=True)
    elif function not in JOBS:
        TransactionalTable(spark, args.output).replace(result)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tillwatch", description="Forecast payment volume and flag anomalies."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        text = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=text.splitlines()[0], description=text
        )
        subparser.add_argument("--output", required=True, help="folder for the results")
        for parameter in inspect.signature(function).parameters.values():
            _add_options(subparser, parameter)
        if function not in JOBS:
            subparser.add_argument(
                "--csv", action="store_true", help="write CSV instead of Parquet"
            )
    return parser


def _add_options(subparser: ArgumentParser, parameter: inspect.Parameter) -> None:
    def add_option(name: str, **kwargs: object) -> None:
        subparser.add_argument("--" + name.replace("_", "-"), **kwargs)

    match parameter.name:
        case "spark" | "output" | "candidates":
            pass
        case "tables" | "data_dir":
            add_option("data", required=True, help="folder of the input tables")
            if parameter.name == "tables":
                add_option(
                    "models",
                    help="output of a training job, to use instead of the stored models",
                )
        case "payments":
            add_option(
                "arrivals",
                required=True,
                help="folder in which Parquet files of payments land",
            )
            add_option(
                "files_per_batch", type=int, help=SIMPLE_OPTIONS["files_per_batch"][1]
            )
        case "database":
            required = parameter.default is parameter.empty
            add_option(
                "database",
                type=Path,
                required=required,
                help="file of JDBC settings, key=value",
            )
        case "rewind":
            add_option(
                "rewind",
                action="store_true",
                help="accept a clock before that of the last run",
            )
        case "settings":
            if parameter.default == TrainingSettings():
                add_option(
                    "quick",
                    action="store_true",
                    help="start from a short training's settings",
                )
            for name, arg_type in TRAINING_OPTIONS.items():
                add_option(
                    name,
                    type=arg_type,
                    help=f"default: {getattr(parameter.default, name)}",
                )
        case name if parameter.default is parameter.empty:
            add_option(
                name,
                type=SIMPLE_OPTIONS[name][0],
                required=True,
                help=SIMPLE_OPTIONS[name][1],
            )
        case name:
            arg_type, help_text = SIMPLE_OPTIONS[name]
            default = parameter.default
            add_option(
                name,
                type=arg_type,
                default=default,
                help=f"{help_text} (default: {default})",
            )


def _resolve_argument(
    parameter: inspect.Parameter, args: Namespace, spark: SparkSession
) -> object:
    match parameter.name:
        case "spark":
            return spark
        case "tables" if args.models:
            return ModelStore.open(spark, args.models).in_service(
                InputTables(spark, args.data)
            )
        case "tables":
            return InputTables(spark, args.data)
        case "data_dir":
            return args.data
        case "payments":
            return read_payment_stream(spark, args.arrivals, args.files_per_batch)
        case "database":
            return args.database and Database.from_settings(args.database.read_text())
        case "settings":
            cli_values = {name: getattr(args, name) for name in TRAINING_OPTIONS}
            overrides = {
                name: value for name, value in cli_values.items() if value is not None
            }
            is_quick = getattr(args, "quick", False)
            return replace(
                QUICK_TRAINING if is_quick else parameter.default, **overrides
            )
        case name:
            return getattr(args, name, parameter.default)
