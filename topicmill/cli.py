"""Command-line interface: ``topicmill JOB [options]``.

Options are generated from each job's function signature and help text from its docstring, so
adding a job requires no changes here.
"""

import argparse
import dataclasses
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from topicmill.jobs import (
    density,
    evaluation,
    features,
    ingest,
    labels,
    news,
    notes,
    reviews,
    streams,
    vectors,
    words,
)

Job = Callable[..., DataFrame]
Modules = Sequence[types.ModuleType]
JOB_MODULES = (
    ingest,
    words,
    features,
    news,
    notes,
    reviews,
    vectors,
    density,
    evaluation,
    labels,
    streams,
)
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative jobs write many checkpoints; let Spark delete those that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat the same plans. To avoid recompiling generated code, the
    # codegen cache must hold all of it, and sessions cloned for caching and streaming must share
    # one class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def find_jobs(modules: Modules = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "spark"]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add one CLI option per parameter, expanding dataclasses into one option per field."""
    for parameter in _get_parameters(function):
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
            parser.set_defaults(**dataclasses.asdict(parameter.default))
            continue
        option = f"--{parameter.name.replace('_', '-')}"
        if param_type is bool:
            parser.add_argument(option, action="store_true")
            continue
        origin = typing.get_origin(param_type)
        if origin in (Sequence, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            option,
            type=json.loads if origin is Mapping else param_type,
            nargs="+" if origin is Sequence else None,
            required=is_required,
            default=None if is_required else parameter.default,
            help=None if is_required else "default: %(default)s",
        )


def _build_arguments(function: Callable, options: argparse.Namespace) -> dict:
    arguments = {}
    for parameter in _get_parameters(function):
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            arguments[parameter.name] = param_type(
                **_build_arguments(param_type, options)
            )
        else:
            arguments[parameter.name] = getattr(options, parameter.name)
    return arguments


def build_parser(modules: Modules = JOB_MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="topicmill",
        description="Group large document collections by content, on Spark.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--result", help="store the returned rows in this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None, modules: Modules = JOB_MODULES) -> None:
    """Run one job in a session configured by ``spark-submit`` or the Spark defaults."""
    options = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("topicmill").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"topicmill {options.job.__name__}")
    spark = (
        SparkSession.getActiveSession()
        or builder.config(map=SESSION_SETTINGS).getOrCreate()
    )
    result = options.job(spark, **_build_arguments(options.job, options))
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(options.show, truncate=60)
