"""Run any job or report from the command line."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from careledger.catalog import get_all_queries, collect_queries
from careledger.runtime.session import build_session
from careledger.sources import upkeep
from careledger.sources.exports import write_csv

# Option parsers keyed by parameter type annotation. Other types are parsed as strings.
_ARG_PARSERS = {int: int, float: float, date: date.fromisoformat, Sequence[int]: int}
_FOLDER_HELP = {
    "data_dir": "the folder of raw tables",
    "target": "the warehouse folder",
}
_TARGET_HELP = "the warehouse folder; without it, no table is kept"

Commands = Mapping[str, Callable[..., DataFrame]]


def build_parser(queries: Commands) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, deriving its options from the query's signature."""
    parser = argparse.ArgumentParser(prog="careledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in queries.items():
        summary = inspect.getdoc(query).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(query=query)
        _, folder_param, *option_params = inspect.signature(query).parameters.values()
        subparser.add_argument(folder_param.name, help=_FOLDER_HELP[folder_param.name])
        subparser.add_argument(
            "--database",
            help="where stored tables get their names; default: the session's",
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it, the first rows are printed",
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="of the output",
        )
        for param in option_params:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_ARG_PARSERS.get(param.annotation, str),
                nargs="*" if isinstance(param.default, tuple) else None,
                default=param.default,
                help=_TARGET_HELP if param.name == "target" else "default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None, commands: Commands | None = None) -> None:
    """Run the query selected by the command-line arguments, and write or print its result."""
    options = vars(
        build_parser(
            commands or get_all_queries() | collect_queries(upkeep)
        ).parse_args(argv)
    )
    query, output, output_format, database = (
        options.pop(name) for name in ("query", "output", "format", "database")
    )
    spark = build_session()
    if database:
        spark.catalog.setCurrentDatabase(database)
    result = query(spark, **options)
    if output is None:
        result.show(truncate=40)
    elif output_format == "csv":
        write_csv(result, output)
    else:
        result.write.parquet(output)
