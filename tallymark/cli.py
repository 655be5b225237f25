"""Command-line interface: one subcommand per job, with options derived from the job's signature."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import DataFrame, SparkSession

from tallymark.plans import (
    climate,
    corpus,
    follows,
    imports,
    keys,
    planets,
    rentals,
    sketches,
)
from tallymark.sources.scratch import scratch_scope
from tallymark.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    imports,
    corpus,
    sketches,
    keys,
    rentals,
    planets,
    follows,
    climate,
    streaming_jobs,
)


def discover_jobs(modules: Sequence[ModuleType]) -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymark")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(name), help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=50, help="rows to print"
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    parser = build_parser(modules)
    options = vars(parser.parse_args(argv))
    job, output_path, show_rows = (
        options.pop(name) for name in ("job", "save", "show")
    )
    spark = SparkSession.getActiveSession() or _create_session(job.__name__)
    try:
        with scratch_scope():
            result = job(spark, **options)
            if output_path:
                result.write.parquet(output_path)
            else:
                result.show(show_rows, truncate=False)
    except (
        ValueError,
        NotADirectoryError,
        AnalysisException,
        PythonException,
    ) as error:
        parser.exit(1, f"tallymark: {error}\n")


def _create_session(job_name: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"tallymark {job_name}")
    return builder.config("spark.ui.enabled", "false").getOrCreate()


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    required = parameter.default is parameter.empty
    name = parameter.name if required else f"--{_to_kebab_case(parameter.name)}"
    if annotation is bool:
        parser.add_argument(name, action="store_true")
        return

    kwargs = (
        {}
        if required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    if typing.get_origin(annotation) is Sequence:
        kwargs["nargs"] = "+"
        (annotation,) = typing.get_args(annotation)
    accepted_types = typing.get_args(annotation) or (annotation,)
    parser.add_argument(
        name, type=str if str in accepted_types else accepted_types[0], **kwargs
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
