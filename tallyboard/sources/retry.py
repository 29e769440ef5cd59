"""Retry logic for reading a table that may be temporarily unavailable."""

import logging
import time
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Exponential backoff: the delay starts at the minimum and doubles up to the maximum.
MIN_BACKOFF_SECONDS = 1
MAX_BACKOFF_SECONDS = 60


class ReadResult(NamedTuple):
    """The DataFrame from a successful read and the number of attempts it took."""

    rows: DataFrame
    attempts: int


def read_with_retry(
    read_fn: Callable[[], DataFrame], max_attempts: int, wait: bool = False
) -> ReadResult:
    """Try ``read_fn`` up to ``max_attempts`` times, raising the last error if all attempts fail.

    Retries cover connecting and schema inference. Rows are fetched lazily, by tasks that Spark
    retries itself. Set ``wait`` to use exponential backoff between attempts.
    """
    if max_attempts < 1:
        raise ValueError(f"at least one attempt is needed, not {max_attempts}")
    backoff_seconds = MIN_BACKOFF_SECONDS
    for attempt in count(1):
        try:
            return ReadResult(read_fn(), attempt)
        except Exception as error:
            if attempt >= max_attempts or _is_fatal(error):
                raise
            # Don't log the error message: it may include a connection URL with a password.
            log.warning(
                "Attempt %d of %d failed: %s",
                attempt,
                max_attempts,
                type(error).__name__,
            )
        if wait:
            time.sleep(backoff_seconds)
            backoff_seconds = min(2 * backoff_seconds, MAX_BACKOFF_SECONDS)


def _is_fatal(error: Exception) -> bool:
    if isinstance(error, Py4JJavaError):
        non_fatal = SparkSession.active()._jvm.scala.util.control.NonFatal
        return not non_fatal.apply(error.java_exception)
    return isinstance(error, MemoryError)
