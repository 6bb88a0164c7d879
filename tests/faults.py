"""Fault injection for simulating job failures at commit boundaries."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from adstrata.sources.files import Folder

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stop_at_commit(number: int = 1, published: bool = False) -> Iterator[None]:
    """Inject a failure just before commit `number`, or just after it if `published`, and assert that the block raises."""
    original_claim = Folder.claim
    commit_counter = itertools.count(1)

    def failing_claim(*args) -> bool:
        if next(commit_counter) < number:
            return original_claim(*args)
        if published:
            original_claim(*args)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with mock.patch.object(Folder, "claim", failing_claim), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
