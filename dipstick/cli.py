"""Command-line interface: ``python -m dipstick JOB INPUT OUT_DIR [options]``.

Options are derived from each job's keyword parameters. The exit code is 0 on success and 1 on failure.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from dipstick.fleet import POLL_INTERVAL
from dipstick.functions.clock import log_clock_now
from dipstick.jobs import JOBS, RETURNS_OWN_OUTPUT, Job
from dipstick.session import create_session_builder
from dipstick.sinks.publication import Outputs
from dipstick.sources.schemas import TABLE_SCHEMAS
from dipstick.sources.tables import Tables

log = logging.getLogger("dipstick")


def minutes(text: str) -> timedelta:
    """Parse a duration given in minutes."""
    return timedelta(minutes=float(text))


def log_time(text: str) -> datetime:
    """Parse a naive ISO timestamp in the log time zone."""
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise ValueError("Times are on the clock of the logs and take no zone.")
    return timestamp


_OPTION_PARSERS = {datetime: log_time, date: date.fromisoformat, timedelta: minutes}
_METAVARS = {datetime: "TIME", date: "DATE", timedelta: "MINUTES", str: "PATH"}


def _add_job_subparser(subparsers, name: str, job: Job, now: datetime) -> None:
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    _, source, *options = inspect.signature(job).parameters.values()
    subparser.add_argument("source", metavar=source.name.upper())
    subparser.add_argument("out_dir", metavar="OUT_DIR")
    for option in options:
        if option.name not in ("out_dir", "clock"):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}", **_argument_kwargs(option, now)
            )


def _argument_kwargs(option: inspect.Parameter, now: datetime) -> dict:
    """Build the ``add_argument`` kwargs for a job option.

    ``now`` and ``today`` default to the current time and date; other date and timestamp options are required.
    """
    option_type = (typing.get_args(option.annotation) or [option.annotation])[0]
    if option_type is bool:
        return {"action": "store_true"}
    kwargs = {
        "type": _OPTION_PARSERS.get(option_type, option_type),
        "metavar": _METAVARS.get(option_type, "NUMBER"),
    }
    if option.name == "every":
        return kwargs | {
            "nargs": "?",
            "const": POLL_INTERVAL,
            "help": "keep running, by default at every poll",
        }
    if option.name in ("now", "today"):
        return kwargs | {
            "default": now if option_type is datetime else now.date(),
            "help": "default: the clock",
        }
    if option.default is option.empty or isinstance(option.default, date):
        return kwargs | {"required": True}
    return kwargs | {"default": option.default, "help": "default: %(default)s"}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="dipstick", description="Run one job over a fleet's tank data."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    now = log_clock_now().replace(microsecond=0)
    for name, job in JOBS.items():
        _add_job_subparser(subparsers, name, job, now)
    return parser


def run_job(
    spark: SparkSession, job: str, source: str, out_dir: str, **options
) -> None:
    """Run a job and publish its result to ``results/JOB``, unless the job already wrote that result.

    Table schemas are validated before a batch job, since a missing column would silently be read as null.
    """
    parameters = inspect.signature(JOBS[job]).parameters
    if "data_dir" in parameters and "every" not in parameters:
        tables = Tables(spark, source)
        tables.check(*(name for name in tables.stored_names() if name in TABLE_SCHEMAS))
    if "out_dir" in parameters:
        options["out_dir"] = out_dir
    result = JOBS[job](spark, source, **options)
    if "every" not in parameters and JOBS[job] not in RETURNS_OWN_OUTPUT:
        Outputs(spark, out_dir)[f"results/{job}"].replace(result)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit code."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        run_job(
            create_session_builder(f"dipstick {args.job}").getOrCreate(), **vars(args)
        )
    except Exception:
        log.exception("%s failed.", args.job)
        return 1
    log.info("%s finished; its output is in %s.", args.job, args.out_dir)
    return 0
