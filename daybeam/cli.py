"""Command-line job runner: ``python -m daybeam JOB INPUT_DIR [NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType

from pyspark.sql import DataFrame

from daybeam.models.settings import Learner
from daybeam.plans import (
    accuracy,
    datasets,
    fleet,
    forecasts,
    hourly,
    ingest,
    promotion,
    rehearsal,
    serving,
    submissions,
    training_quality,
    tuning,
    validation,
    weather,
    weather_quality,
)
from daybeam.runtime import create_session_builder
from daybeam.sources.tables import InputError
from daybeam.streaming import monitoring, scoring, training
from daybeam.streaming import weather as streaming_weather

_MODULES = (
    ingest,
    hourly,
    weather,
    datasets,
    forecasts,
    serving,
    fleet,
    promotion,
    rehearsal,
    validation,
    tuning,
    submissions,
    accuracy,
    weather_quality,
    training_quality,
    streaming_weather,
    training,
    monitoring,
    scoring,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions that require only a session and directories and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(inspect.signature(function))
    }


def _is_job(signature: inspect.Signature) -> bool:
    required_types = {
        p.annotation for p in signature.parameters.values() if p.default is p.empty
    }
    has_job_params = required_types in (
        {"SparkSession", "str"},
        {"SparkSession", "Data"},
    )
    return signature.return_annotation == "DataFrame" and has_job_params


def _parse_options(
    job: Callable[..., DataFrame], pairs: Sequence[str]
) -> dict[str, object]:
    signature, options = inspect.signature(job), {}
    for name, _, raw_value in (pair.partition("=") for pair in pairs):
        if name not in signature.parameters:
            valid_names = ", ".join(list(signature.parameters)[2:]) or "none"
            raise TypeError(f"unknown parameter {name!r}; this job has: {valid_names}")
        options[name] = _parse_option_value(signature.parameters[name], raw_value)
    signature.bind(None, None, **options)
    return options


def _parse_option_value(parameter: inspect.Parameter, raw_value: str) -> object:
    """Parse non-string options as JSON. A JSON object overrides fields of the default value."""
    if parameter.annotation.startswith("str"):
        return raw_value
    value = json.loads(raw_value)
    if isinstance(value, dict):
        return replace(parameter.default, **value)
    if isinstance(value, list) and "Learner" in parameter.annotation:
        return [Learner(**settings) for settings in value]
    return value


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run one job, and save or show its result."""
    jobs = discover_jobs(modules)
    summaries = (
        f"  {name:30}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="daybeam",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "input_dir", help="folder of the input tables, or of a delivery"
    )
    parser.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="the job's parameters"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result there as Parquet"
    )
    args = parser.parse_intermixed_args(argv)
    try:
        options = _parse_options(jobs[args.job], args.options)
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybeam").setLevel(logging.INFO)
    spark = create_session_builder(f"daybeam {args.job}").getOrCreate()
    try:
        result = jobs[args.job](spark, args.input_dir, **options)
    except InputError as error:
        parser.exit(1, f"daybeam: {error}\n")
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()
