"""Command-line entry point: `python -m driftwatch JOB DATA_DIR`."""

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from driftwatch import plans, streaming
from driftwatch.config import Settings
from driftwatch.functions.times import to_naive_utc, utc_now
from driftwatch.session import create_local_session

JobRegistry = dict[str, Callable[..., DataFrame]]

# Jobs whose result can signal failure. A nonzero exit code lets the scheduler skip downstream jobs.
FAILURE_CHECKS: dict[str, Callable[[DataFrame], bool]] = {
    "validate_raw_table": lambda report: not report.first().suite_passed,
    "evaluate_challenger": lambda result: result.isEmpty(),
}


def jobs() -> JobRegistry:
    """Return all jobs in the `plans` and `streaming` packages, keyed by name."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            registry |= discover_jobs(importlib.import_module(module.name))
    return registry


def discover_jobs(module: ModuleType) -> JobRegistry:
    """Find the module's own public functions that take `spark, data_dir` and return a DataFrame."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(
    argv: Sequence[str] | None = None, available: JobRegistry | None = None
) -> int:
    """Run a job from `available`, which defaults to `jobs()`, and return the exit code."""
    available = available or jobs()
    parser = _build_parser(available)
    args = parser.parse_args(argv)
    job = available[args.job]
    options = dict(args.option or [])
    job_params = inspect.signature(job).parameters
    if unknown := options.keys() - job_params.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    if args.output and "output_dir" in job_params:
        options["output_dir"] = args.output
    if "settings" in job_params:
        options["settings"] = _load_run_settings(args.settings, args.as_of)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("driftwatch").setLevel(logging.INFO)
    result = job(_get_or_create_session(args.cores), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(25, truncate=60)
    return int(args.job in FAILURE_CHECKS and FAILURE_CHECKS[args.job](result))


def _build_parser(available: JobRegistry) -> argparse.ArgumentParser:
    job_help = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in available.items()
    )
    parser = argparse.ArgumentParser(
        prog="driftwatch",
        epilog="jobs:\n" + "\n".join(sorted(job_help)),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=available, metavar="JOB")
    add("data_dir", metavar="DATA_DIR", help="the folder of input tables")
    add(
        "--output",
        metavar="DIR",
        help="where the job keeps its tables, and resumes from",
    )
    add(
        "--settings",
        metavar="FILE",
        help="a TOML file that overrides the default parameters",
    )
    add(
        "--option",
        metavar="NAME=VALUE",
        type=_option,
        action="append",
        help="for the job itself",
    )
    add(
        "--as-of",
        metavar="TIME",
        type=_run_time,
        help="the run time in ISO form (UTC), or 'now'",
    )
    add(
        "--save",
        metavar="DIR",
        help="write the result to a new Parquet folder, not the screen",
    )
    add(
        "--cores",
        metavar="N",
        default="*",
        help="how many to use when not under spark-submit",
    )
    return parser


def _get_or_create_session(cores: str) -> SparkSession:
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        # Launched by spark-submit, which supplies its own configuration.
        return SparkSession.builder.getOrCreate()
    return SparkSession.getActiveSession() or create_local_session(cores)


def _load_run_settings(path: str | None, run_time: datetime | None) -> Settings:
    settings = Settings.load(path) if path else Settings()
    if run_time is None:
        return settings
    return settings.changed(
        monitoring={"as_of": run_time}, scoring={"run_at": run_time}
    )


def _run_time(text: str) -> datetime:
    return utc_now() if text == "now" else to_naive_utc(datetime.fromisoformat(text))


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    sys.exit(main())
