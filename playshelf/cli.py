"""Command-line interface: ``python -m playshelf JOB DATA_DIR``. Job parameters are exposed as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from playshelf.defaults import AS_OF
from playshelf.functions.times import today
from playshelf.jobs import Job, all_jobs
from playshelf.session import build_session

# Stored tables are unordered, so the marts are sorted on read, by descending playtime.
DEFAULT_SORT_ORDERS = {
    "gold_playtime": ["playtime_forever:desc", "account_id", "appid"],
    "gold_genres": ["playtime_total:desc", "account_id", "genres"],
    "gold_categories": ["playtime_total:desc", "account_id", "categories"],
}


def _argparse_options(annotation: type) -> dict[str, object]:
    """Map a type annotation to argparse options. ``date | None`` is parsed as a date, and ``bool`` becomes a flag."""
    value_type = next(iter(typing.get_args(annotation)), annotation)
    if value_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if value_type is date else value_type}


def _add_job_subcommand(
    subparsers: argparse._SubParsersAction, name: str, job: Job
) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.add_argument("data_dir", help="the folder with the input tables")
    subparser.add_argument(
        "--result",
        help="write the result to this new Parquet folder, instead of showing its top",
    )
    subparser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show; default: %(default)s",
    )
    subparser.add_argument(
        "--order-by",
        nargs="+",
        metavar="COLUMN[:desc]",
        default=DEFAULT_SORT_ORDERS.get(name),
        help="default: %(default)s",
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            default=today() if parameter.default == AS_OF else parameter.default,
            help="default: %(default)s",
            **_argparse_options(parameter.annotation),
        )
    subparser.set_defaults(job=job)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="playshelf", description="Game-library analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        _add_job_subcommand(subparsers, name, job)
    return parser


def _sort_key(text: str) -> Column:
    return (
        F.desc_nulls_last(text.removesuffix(":desc"))
        if text.endswith(":desc")
        else F.asc_nulls_last(text)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job, result_path, num_rows, order_by = (
        options.pop(name) for name in ("job", "result", "rows", "order_by")
    )
    logging.basicConfig()
    logging.getLogger("playshelf").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if order_by:
        result = result.orderBy(*map(_sort_key, order_by))
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(num_rows, truncate=40)
