"""Command-line interface: one subcommand per query or job, with options generated from the function's signature."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ranktide.registry import discover_entry_points
from ranktide.session import build_session
from ranktide.sources.sinks import write_csv, write_json, write_table
from ranktide.sources.storage import resolve_output_folder

_WRITERS = {"parquet": write_table, "json": write_json, "csv": write_csv}

# argparse settings by parameter type annotation. Parameters of any other type receive the raw string.
_OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    datetime | None: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
    Callable[[str], str]
    | None: {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a query or job, optionally export the result, and print its first rows."""
    parser = parser or build_parser()
    options = vars(parser.parse_args(argv))
    function, master, export_dir, export_format, num_rows = (
        options.pop(name)
        for name in ("function", "master", "export_dir", "format", "show")
    )
    spark = build_session(master)
    try:
        result = function(spark, **options)
        if export_dir is not None:
            export_path = f"{resolve_output_folder(spark, export_dir)}/{function.__name__}.{export_format}"
            result = _WRITERS[export_format](result, export_path)
    except (AnalysisException, OSError, ValueError) as exc:
        parser.exit(1, f"{parser.prog} {function.__name__}: {exc}\n")
    result.show(num_rows, truncate=40)


def build_parser(
    entry_points: Mapping[str, Callable[..., DataFrame]] | None = None,
    prog: str = "ranktide",
    description: str = "Analytics for snapshots of video charts.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point, defaulting to all chart queries and jobs."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY_OR_JOB")
    for name, function in (entry_points or discover_entry_points()).items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_parameters(subparser, function)
        subparser.add_argument(
            "--export-dir", help="also write the result to a subfolder of this folder"
        )
        subparser.add_argument(
            "--format", choices=_WRITERS, default="parquet", help="format of the export"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--master", help="Spark master, if it is not set by spark-submit"
        )
        subparser.set_defaults(function=function)
    return parser


def _add_parameters(
    subparser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    subparser.add_argument("data_dir", help="folder of the input tables")
    for parameter in list(inspect.signature(function).parameters.values())[2:]:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            required=parameter.name == "output_dir",
            help=None if parameter.default is None else "default: %(default)s",
            **_OPTION_TYPES.get(parameter.annotation, {}),
        )
