"""Fault injection: process crashes around commits, and tasks that fail on their first attempt."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark import TaskContext

from tierworks.storage.files import FileSystemClient


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(moment):
    """Simulate a crash just before (even ``moment``) or just after (odd ``moment``) a commit rename."""
    crash_points = count()
    original_rename = FileSystemClient.rename

    def rename_with_crash(fs, source, target):
        if next(crash_points) == moment:
            raise SimulatedCrash
        renamed = original_rename(fs, source, target)
        if next(crash_points) == moment:
            raise SimulatedCrash
        return renamed

    with patch.object(FileSystemClient, "rename", rename_with_crash):
        yield


def run_with_crashes(job):
    """Rerun a job until it completes, crashing it before and after each commit. Return the number of crashes."""
    for crash_count in range(100):
        try:
            with stopping_at(crash_count % 2):
                job()
            return crash_count
        except SimulatedCrash:
            continue
    raise AssertionError("the job makes no progress")


def fail_first_attempt(df):
    """Return the same rows, but make each task's first attempt fail after it has emitted all of its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)
