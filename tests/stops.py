"""Fault injection helpers that simulate a job crashing at a chosen point."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from tripmart.sources.journal import Journal

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before_saving(is_the_moment: Callable[[dict], object]) -> Iterator[None]:
    """Inject a failure just before a journal update that matches the predicate, and assert that the block raises it."""
    original_update = Journal.update

    def update_or_fail(journal: Journal, **notes) -> None:
        if is_the_moment(notes):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_update(journal, **notes)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Journal, "update", update_or_fail)
        yield


def rewrite_is_staged(notes: dict) -> bool:
    """Return True if new rows are staged but the rewrite is not yet committed."""
    return bool(notes.get("staged"))


def rewrite_is_copied(notes: dict) -> bool:
    """Return True if a committed rewrite has been applied but is not yet marked complete."""
    return notes == {"staged": None}
