"""Fault injection: fail jobs just before a table commit and while its files are being moved."""

from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from typing import TypeVar
from unittest.mock import patch

from plumeline.sources.warehouse import Table

Result = TypeVar("Result")

_INJECTED_FAILURE_MESSAGE = "stopped for the test"


def run_with_failures(job: Callable[[], Result], **failure_options) -> Result:
    with inject_failures(**failure_options):
        return retry_until_done(job)


def inject_failures(
    at_write: int = 2, while_moving: bool = True
) -> AbstractContextManager:
    """Patch table commits so that write number ``at_write`` to each table fails.

    The failure occurs after the files are staged but before the commit. If ``while_moving`` is set,
    the next write also fails, after committing and moving aside one of the directories it replaces.
    """
    write_counts: Counter[str] = Counter()
    original_commit = Table._commit

    def commit_or_fail(table: Table, state):
        if not state.staged:
            return original_commit(table, state)
        write_counts[table.path] += 1
        if write_counts[table.path] == at_write:
            raise OSError(_INJECTED_FAILURE_MESSAGE)
        committed_state = original_commit(table, state)
        if while_moving and write_counts[table.path] == at_write + 1:
            for name in state.retired[:1]:
                table._data.child(name).move_into(table._aside(state).child(name))
            raise OSError(_INJECTED_FAILURE_MESSAGE)
        return committed_state

    return patch.object(Table, "_commit", commit_or_fail)


def retry_until_done(job: Callable[[], Result]) -> Result:
    """Retry a job after each injected failure, and assert that it failed at least once."""
    for num_failures in range(40):
        try:
            result = job()
        except Exception as error:
            if _INJECTED_FAILURE_MESSAGE not in f"{error} {error.__cause__}":
                raise
        else:
            assert num_failures, "the job was never stopped"
            return result
    raise AssertionError("the job makes no progress")


def run_checks_concurrently(check: Callable[[str], None], names: Iterable[str]) -> None:
    """Run ``check`` for each name concurrently, since each run uses less than one core."""
    with ThreadPoolExecutor() as pool:
        futures = {name: pool.submit(check, name) for name in names}
    if errors := {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }:
        raise ExceptionGroup(", ".join(errors), list(errors.values()))
