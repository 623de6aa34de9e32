"""Command-line interface: ``python -m sitegauge``."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

import sitegauge
from sitegauge.plans.run import run_basic, run_full
from sitegauge.plans.settings import Settings, load_settings
from sitegauge.session import build_session
from sitegauge.sinks.files import write_parquet

Job = Callable[[SparkSession, str], DataFrame]

REPORTING_PACKAGES = (
    "analytics",
    "changes",
    "models",
    "plans",
    "quality",
    "sources",
    "streaming",
)


def find_jobs(packages: Sequence[str] = REPORTING_PACKAGES) -> dict[str, Job]:
    """Discover the jobs in ``packages``, keyed by name. A job is a function ``<name>_job(spark, data_dir)``."""
    jobs = {}
    for package in (importlib.import_module(f"sitegauge.{name}") for name in packages):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {
                name.removesuffix("_job"): job
                for name, job in functions
                if name.endswith("_job")
            }
    return dict(sorted(jobs.items()))


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sitegauge", description=sitegauge.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    run_parser = subparsers.add_parser(
        "run", help="the whole reporting run, with locations from a settings file"
    )
    run_parser.add_argument(
        "settings", nargs="?", default=os.environ.get("CONFIG_PATH", "config.json")
    )
    basic_parser = subparsers.add_parser(
        "run-basic",
        help="the run without side files, with locations from the environment",
    )
    for subparser in (run_parser, basic_parser):
        subparser.add_argument(
            "--seed",
            action="store_true",
            help="first fill an empty source with made-up data",
        )
    subparsers.add_parser("jobs", help="list the jobs")
    job_parser = subparsers.add_parser(
        "job", help="run one job on a folder of input tables"
    )
    job_parser.add_argument("name", choices=job_names, metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--output",
        help="write the result to this Parquet table instead of showing its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    jobs = find_jobs()
    args = _build_parser(list(jobs)).parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs.items():
            print(f"{name:28}{inspect.getdoc(job)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sitegauge").setLevel(logging.INFO)
    spark = build_session()
    if args.command == "run":
        settings = load_settings(spark, args.settings)
        run_full(
            spark, replace(settings, seed_empty_source=True) if args.seed else settings
        )
    elif args.command == "run-basic":
        run_basic(
            spark, Settings(seed_empty_source=args.seed).overridden_by(os.environ)
        )
    elif args.output:
        write_parquet(jobs[args.name](spark, args.data_dir), args.output)
    else:
        jobs[args.name](spark, args.data_dir).show()
