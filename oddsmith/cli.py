"""Run a job from the command line. Each job parameter is exposed as an option."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from oddsmith.plans import (
    classification,
    corpus,
    evaluation,
    features,
    fitting,
    inspection,
    loading,
    profiling,
    resampling,
    serving,
    text_examples,
    tuning,
)
from oddsmith.session import build_session
from oddsmith.streaming import jobs as streams

JOB_MODULES = (
    loading,
    text_examples,
    classification,
    profiling,
    features,
    resampling,
    fitting,
    tuning,
    serving,
    inspection,
    evaluation,
    corpus,
    streams,
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_session = next(iter(signature.parameters), None) == "spark"
    return takes_session and signature.return_annotation == "DataFrame"


def jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Map command names to the public functions that take ``spark`` and return a DataFrame."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and name[0] != "_"
        and _is_job(function)
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="oddsmith", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(name, help=doc.split("\n")[0], description=doc)
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if default is parameter.empty or default is None:
                arg_type = float if parameter.annotation.startswith("float") else str
                command.add_argument(
                    option, type=arg_type, required=default is not None
                )
            elif default is False:
                command.add_argument(option, action="store_true")
            elif isinstance(default, tuple):
                help_text = f"default: {' '.join(map(str, default))}"
                arg_type = type(default[0])
                command.add_argument(
                    option, type=arg_type, nargs="*", default=default, help=help_text
                )
            else:
                help_text = f"default: {default}"
                command.add_argument(
                    option, type=type(default), default=default, help=help_text
                )
        command.add_argument(
            "--result", help="write the result here as Parquet, not to the screen"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    result_df = job(build_session(f"oddsmith {job.__name__}"), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)
