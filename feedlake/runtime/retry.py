"""Retry logic for transient write failures."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Exception names in a failed job's stack trace that indicate an overloaded or unreachable store.
TRANSIENT_ERRORS = (
    "ConnectException",
    "NoRouteToHostException",
    "SocketTimeoutException",
    "RejectedExecutionException",
    "RetriableException",
    "SafeModeException",
    "ThrottledException",
    "SQLTransient",
    "WriteRefused",
)


class WriteRefused(Exception):
    """Raised by a sink to signal a retryable write failure."""


def is_transient(error: Exception) -> bool:
    return isinstance(error, WriteRefused) or any(
        name in str(error) for name in TRANSIENT_ERRORS
    )


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff policy with a retry limit and a predicate for retryable errors."""

    retries: int = 3
    first_pause_seconds: float = 1.0
    applies_to: Callable[[Exception], bool] = is_transient

    def run(self, action: Callable[[], Result]) -> Result:
        """Call `action`, which must be idempotent, until it succeeds or retries are exhausted."""
        for attempt in range(self.retries):
            try:
                return action()
            except Exception as error:
                if not self.applies_to(error):
                    raise
                log.warning(
                    "write failed, retry %d of %d: %s", attempt + 1, self.retries, error
                )
                time.sleep(self.first_pause_seconds * 2**attempt)
        return action()
