"""Library exceptions and helpers for handling Spark errors."""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.logger import PySparkLogger

_SQL_ERROR_LOG = PySparkLogger.getLogger("SQLQueryContextLogger")


class TierworksError(Exception):
    """Base class for the library's exceptions."""


class ConfigError(TierworksError, ValueError):
    """A table definition is invalid."""


class MissingTable(TierworksError, LookupError):
    """A table was never committed or has been dropped."""


class ConcurrentWrite(TierworksError):
    """A concurrent writer modified the table first. Nothing was committed, so the write is safe to retry."""


class RuleViolation(TierworksError):
    """Rows violated a FAIL rule, so the write was aborted without committing."""


def describe_error(error: Exception) -> str:
    """Return the first line of an error message, omitting the query plan that Spark appends."""
    return str(error).strip().split("\n")[0]


@contextmanager
def expecting_sql_errors() -> Iterator[None]:
    """Suppress PySpark's SQL error logging for the current thread, for code where such errors are expected."""
    thread_id = threading.get_ident()

    def is_from_other_thread(record: logging.LogRecord) -> bool:
        return record.thread != thread_id

    _SQL_ERROR_LOG.addFilter(is_from_other_thread)
    try:
        yield
    finally:
        _SQL_ERROR_LOG.removeFilter(is_from_other_thread)
