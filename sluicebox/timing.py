"""Wall-clock job timing for the audit log and its runtime budgets."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple


class Span(NamedTuple):
    start: datetime
    end: datetime


def utc_now() -> datetime:
    return datetime.now(UTC)


def time_job(job: Callable[[], object]) -> Span:
    """Run a job and return its start and end times."""
    start = utc_now()
    job()
    return Span(start, utc_now())
