"""CLI entry point: `python -m demandloom JOB --data-dir DIR`. Job parameters map to options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from demandloom import plans, streaming
from demandloom.session import build_session

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the batch and streaming forecasting jobs, keyed by name."""
    return discover_jobs(
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Find the public functions with the signature `(spark, data_dir, ...) -> DataFrame`."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("demandloom", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--save-to", help="a new folder for the whole result, as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=(
                    parameter.annotation
                    if parameter.annotation in (int, float)
                    else str
                ),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job selected on the command line. `jobs` defaults to the forecasting jobs."""
    options = vars(build_parser(jobs or find_jobs()).parse_args(argv))
    job, n_rows, output_path = (
        options.pop(name) for name in ("job", "show", "save_to")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(job.__name__)
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    result_df.show(n_rows, truncate=False)
