"""Command-line interface: each job and query in the plans package is a subcommand with the same parameters."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from darkhour import plans
from darkhour.errors import InputError
from darkhour.session import session_builder


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Map command names to the public functions in the plans package whose first parameter is ``spark``."""
    commands = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            takes_spark_first = (
                next(iter(inspect.signature(function).parameters), None) == "spark"
            )
            if (
                function.__module__ == module_info.name
                and takes_spark_first
                and not name.startswith("_")
            ):
                commands[name.replace("_", "-")] = function
    return commands


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Required parameters become positional arguments, and those with defaults become options."""
    parser = argparse.ArgumentParser(
        prog="darkhour",
        description="County-hour outage labels from utility outage maps.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            else:
                arg_type = (
                    parameter.annotation
                    if parameter.annotation in (int, float)
                    else str
                )
                subparser.add_argument(
                    option,
                    type=arg_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet table",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    n_preview_rows = options.pop("show")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("darkhour").setLevel(logging.INFO)
    spark = session_builder(f"darkhour {function.__name__}").getOrCreate()
    try:
        result = function(spark, **options)
    except InputError as error:
        raise SystemExit(str(error)) from error
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(n_preview_rows, truncate=False)
