"""Command-line interface: ``python -m hearthline <job> <arguments>``.

Arguments are generated from each job's signature, which keeps the CLI in sync with the functions.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame

from hearthline.plans import (
    drift,
    experiments,
    features,
    feedback,
    fitting,
    lifecycle,
    listings,
    logs,
    monitoring,
    runs,
    serving,
    stores,
    training,
    validation,
)
from hearthline.session import build_session
from hearthline.streaming import backups, intake, matching, metrics

_MODULES = (
    listings,
    features,
    fitting,
    training,
    validation,
    runs,
    serving,
    feedback,
    logs,
    experiments,
    drift,
    monitoring,
    stores,
    lifecycle,
    intake,
    metrics,
    matching,
    backups,
)

# argparse options by parameter type. Other types, such as rule sets, can only be set from Python.
_ARGUMENT_OPTIONS_BY_TYPE = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    datetime: {"type": datetime.fromisoformat},
    bool: {"action": argparse.BooleanOptionalAction},
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions that take ``spark`` first and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="hearthline")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save-to", help="write the result there as Parquet, not to screen"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if (options := _ARGUMENT_OPTIONS_BY_TYPE.get(parameter.annotation)) is None:
        return
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, default=parameter.default, help="[%(default)s]", **options
        )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run the selected job from ``modules`` and show or save its result."""
    arguments = vars(build_parser(modules).parse_args(argv))
    job = arguments.pop("job")
    save_to = arguments.pop("save_to")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hearthline").setLevel(logging.INFO)
    result = job(build_session(), **arguments)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=40)
