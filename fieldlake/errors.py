"""Exceptions raised by jobs."""

from pyspark.errors import PySparkException


class InvalidInput(ValueError):
    """Raised when an input file or table is invalid."""


class RunFailed(RuntimeError):
    """Raised when a scheduled run fails after exhausting its retries."""


def summarize_error(error: Exception) -> str:
    """Return the first line of an error, which omits the JVM stack trace for Spark errors."""
    first_line = next(iter(str(error).strip().splitlines()), "")
    if isinstance(error, PySparkException):
        return first_line
    return f"{type(error).__name__}: {first_line}"
