"""Helpers to inject a failure at a given job step and check which files a rerun rewrites."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import pytest

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: object, step: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch the function ``step`` on ``owner`` to fail on call number ``call``, and assert that the block raises.

    The failure is raised before the original function runs, or after it if ``after`` is true.
    """
    original = getattr(owner, step)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InterruptedError(_INJECTED_FAILURE_MESSAGE)

    with mock.patch.object(owner, step, inject_failure), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield


def list_data_files(directory: str) -> set[Path]:
    """Return the part files under ``directory``. Spark never reuses file names, so equal sets mean nothing was rewritten."""
    return set(Path(directory).rglob("part-*"))
