"""Command-line interface. Each job's options are generated from its function signature."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from civicmart import analysis, models, plans, quality, steps, streaming
from civicmart.errors import CivicmartError
from civicmart.runtime.session import build_session

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, streaming, quality, analysis, models, steps)
    for name in package.__all__
}

_OPTION_HELP = {
    "data_dir": "folder of the input tables, each named <table>.parquet",
    "warehouse_dir": "folder of the warehouse; scratch storage if left out",
    "run_time": "the scheduled time that identifies the run, in ISO format; UTC without a zone",
    "wave": "year of the survey wave",
    "name": "name of the table",
    "query": "SQL that names the tables it reads in curly braces",
    "csv_path": "file, folder or pattern of CSV files that share one header",
    "single_line_records": "no field holds a line break, so files can be split over tasks",
    "regional_api": "address of the regional economy API",
    "census_api": "address of the census API",
    "regional_dataset": "dataset of the regional API",
    "census_dataset": "dataset of the census API",
    "gdp_table": "the regional API's table of GDP",
    "rpp_table": "the regional API's table of the price index",
    "line_code": "line of the regional tables",
    "tables": "tables of the regional API",
    "variables": "variables of the census API",
    "releases": "each wave's folder of CSV files, as WAVE=FOLDER",
    "table_names": "other names for tables in the database, as TABLE=NAME",
    "in_database": "use the database of the spark.civicmart.jdbc.* settings as the warehouse",
    "connections": "requests in flight at once",
    "pause_seconds": "wait before asking for an earlier year",
    "runs_per_commit": "archived runs replayed in one pass",
    "staging_name": "catalog database of the staging layer",
    "mart_name": "catalog database of the mart",
    "files_per_batch": "most input files in one batch; all that have landed if left out",
    "interval": "keep running, and look for arrivals this often, such as '5 minutes'",
    "first_year": "first year of the result",
    "last_year": "last year of the result",
    "year": "year to forecast",
    "places": "counties named for each state and year",
    "classes": "colour classes in each layer",
    "clusters": "number of clusters",
    "components": "number of components",
    "resamples": "resamples of each group",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its result or write it to Parquet."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("output")
    num_rows = options.pop("show")
    spark = build_session(dict(options.pop("conf")))
    try:
        result = job(spark, **options)
    except (CivicmartError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="civicmart", description="Run a job of the warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type, _ = get_args(param_type)
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text = _OPTION_HELP[parameter.name]
    if param_type is bool:
        subparser.add_argument(flag, action="store_true", help=help_text)
        return
    # A scheduled run must never fall back to the library's fixed default run time.
    required = parameter.default is parameter.empty or param_type is datetime
    default = None if required else parameter.default
    subparser.add_argument(
        flag,
        **_argparse_kwargs(param_type),
        required=required,
        default=default,
        help=help_text + ("" if default is None else " (default: %(default)s)"),
    )


def _argparse_kwargs(param_type: type) -> dict:
    """Return the ``add_argument`` kwargs for parsing a scalar, a list or KEY=VALUE pairs."""
    if get_origin(param_type) is Sequence:
        return {"type": get_args(param_type)[0], "nargs": "+"}
    if get_origin(param_type) is not Mapping:
        return {
            "type": datetime.fromisoformat if param_type is datetime else param_type
        }

    def parse_pair(text: str) -> tuple:
        return tuple(
            convert(part)
            for convert, part in zip(
                get_args(param_type), _parse_key_value(text), strict=True
            )
        )

    return {"type": parse_pair, "nargs": "+", "action": _StoreDictAction}


class _StoreDictAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, dict(values))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{text}' is not KEY=VALUE")
    return key, value
