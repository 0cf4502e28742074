"""The ``pitchlog`` CLI, with one subcommand for each function in ``pitchlog.commands``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitchlog.commands import ARGUMENTS, CHOICES, COMMANDS
from pitchlog.session import build_session


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI argument for each parameter after the SparkSession. Keyword-only parameters become options."""
    signature = inspect.signature(function)
    for name, parameter in list(signature.parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        if parameter.default is False:
            parser.add_argument(option, action="store_true", help=ARGUMENTS[name])
        elif parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(option, default=parameter.default, help=ARGUMENTS[name])
        else:
            parser.add_argument(
                name,
                metavar=name.upper(),
                choices=CHOICES.get(name),
                help=ARGUMENTS[name],
            )
        if name in CHOICES:
            help_lines = (
                f"  {choice}: {_get_docstring_summary(handler)}"
                for choice, handler in CHOICES[name].items()
            )
            parser.epilog = "\n".join([f"{name.upper()} is one of:", *help_lines])
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of printing some",
        )
        parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pitchlog", description="Football match pages to a queryable event table."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(function),
            description=inspect.getdoc(function),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, function)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand. Reports are printed as JSON, and streaming queries block until they terminate."""
    arguments = vars(build_parser().parse_args(argv))
    function = COMMANDS[arguments.pop("command")]
    output_path = arguments.pop("output", None)
    num_rows = arguments.pop("rows", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pitchlog").setLevel(logging.INFO)

    try:
        result = function(spark or build_session(), **arguments)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"pitchlog: {error}") from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(num_rows, truncate=60)
    else:
        print(json.dumps(asdict(result) if is_dataclass(result) else result))
