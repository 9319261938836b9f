"""Parsers for command-line values, and helpers that expose job parameters as CLI options."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from supplytrace.jobs import Job

DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}

# Read these parameters from the environment, because command lines are visible in process lists and logs.
SECRET_ENV_VARS = {"pepper": "PSEUDONYM_PEPPER"}


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90d``, ``72h``, ``5m`` or ``30s``."""
    if text[-1:] not in DURATION_UNITS:
        raise ValueError(f"{text!r} does not end in one of {', '.join(DURATION_UNITS)}")
    return timedelta(**{DURATION_UNITS[text[-1]]: float(text[:-1])})


# Keyword arguments for ``add_argument``, keyed by the job parameter's type annotation.
ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": BooleanOptionalAction},
    int: {"type": int},
    str: {},
    date: {"type": date.fromisoformat},
    datetime: {"type": instant},
    timedelta: {"type": duration},
    Sequence[str]: {"nargs": "+"},
}


def add_job_options(parser: ArgumentParser, job: Job) -> None:
    """Add a CLI option for each non-secret job parameter."""
    for parameter in _get_job_parameters(job):
        if parameter.name not in SECRET_ENV_VARS:
            flag = f"--{parameter.name.replace('_', '-')}"
            argparse_kwargs = ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **argparse_kwargs,
            )


def resolve_job_arguments(job: Job, options: Namespace) -> dict[str, object]:
    """Resolve a job's arguments. An unset secret becomes an empty string, never the job's demo default."""
    values = vars(options) | {
        name: os.environ.get(env_var, "") for name, env_var in SECRET_ENV_VARS.items()
    }
    return {
        parameter.name: values[parameter.name] for parameter in _get_job_parameters(job)
    }


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())[2:]
