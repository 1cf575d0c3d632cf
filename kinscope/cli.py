"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from kinscope.plans import (
    application,
    audits,
    embeddings,
    evaluation,
    explanations,
    families,
    features,
    ingest,
    lookalikes,
    model,
    profiles,
    steps,
)
from kinscope.session import build_session
from kinscope.streaming import serving, summaries

JOB_MODULES = (
    application,
    ingest,
    features,
    families,
    audits,
    profiles,
    model,
    embeddings,
    lookalikes,
    evaluation,
    explanations,
    summaries,
    serving,
    steps,
)

# Keyword arguments to `add_argument` for each supported parameter type.
OPTION_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    str | None: {"type": str},
    datetime: {"type": datetime.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
    Mapping[str, str] | None: {"type": json.loads},
}
OPTION_HELP = {
    "work_dir": "where results are saved, and loaded from on a later run",
    "as_of": "the time that login recency is measured from",
    "refresh": "rebuild even what is already saved",
    "k": "look-alikes per account",
    "names": "JSON that maps our table and column names to the database's",
    "complete": "also land row ids, creation times and unverified accounts",
    "path": "a comma-separated feature file with a header",
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all public `(spark, data_dir, ...) -> DataFrame` functions, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(function.__annotations__)[:2] == ["spark", "data_dir"]
        and function.__annotations__["return"] is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job in `modules`."""
    parser = argparse.ArgumentParser("kinscope", description="Data jobs on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="otherwise print this many rows"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if kwargs := OPTION_KWARGS_BY_TYPE.get(parameter.annotation):
                flag = f"--{parameter.name.replace('_', '-')}"
                help_text = (
                    f"{OPTION_HELP.get(parameter.name, '')} (default: %(default)s)"
                )
                subparser.add_argument(
                    flag, default=parameter.default, help=help_text, **kwargs
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, and write or print its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    output_path = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kinscope").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)
