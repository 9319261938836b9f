"""Retries for transient source failures, such as a replica being unavailable during a restore."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

log = logging.getLogger(__name__)

Outcome = TypeVar("Outcome")


class IncompleteExtractError(Exception):
    """Raised when the extract missed source rows at or before the new watermark."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy for source reads, with exponential backoff: ``pause`` doubles after each retry."""

    attempts: int = 1
    pause: timedelta = timedelta(seconds=30)

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.pause < timedelta(0):
            raise ValueError(
                "attempts must be at least 1, and pause must not be negative"
            )

    def run(
        self, description: str, operation: Callable[[], Outcome]
    ) -> tuple[Outcome, int]:
        """Run ``operation`` and return its result and the attempt count. A missing table or column is not retried."""
        for attempt in range(1, self.attempts):
            try:
                return operation(), attempt
            except AnalysisException:
                raise
            except (
                IncompleteExtractError,
                Py4JJavaError,
                PySparkException,
                OSError,
            ) as error:
                # Database error messages may contain row data, so log only the exception type.
                log.warning(
                    "Attempt %d to %s failed with %s",
                    attempt,
                    description,
                    type(error).__name__,
                )
                time.sleep(self.pause.total_seconds() * 2 ** (attempt - 1))
        return operation(), self.attempts


NO_RETRIES = RetryPolicy()
