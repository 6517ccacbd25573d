"""Run any job from the command line: `python -m martkit JOB SOURCE_DIR [options]`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from martkit.session import get_session

JOB_PACKAGES = (
    "plans",
    "ingest",
    "models",
    "quality",
    "cleaning",
    "insights",
    "incremental",
    "streaming",
    "learning",
)


def discover_jobs(
    packages: Sequence[str] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `jobs` module, keyed by name."""
    modules = [import_module(f"martkit.{package}.jobs") for package in packages]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(packages: Sequence[str] = JOB_PACKAGES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job keyword argument."""
    parser = argparse.ArgumentParser(
        prog="martkit", description="Run a warehouse job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(packages).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source_dir", help="an export, a delivery or a built warehouse"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if isinstance(default, bool):
                subparser.add_argument(flag, action="store_true")
            elif isinstance(default, dict):
                subparser.add_argument(
                    flag, type=json.loads, default=default, help="a JSON object"
                )
            else:
                arg_type = int if isinstance(default, int) else str
                subparser.add_argument(
                    flag, type=arg_type, default=default, help="default: %(default)s"
                )
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    save_dir = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    result = job(get_session(), **options)
    if save_dir:
        result.write.parquet(save_dir)
    else:
        result.show(num_rows, truncate=40)
