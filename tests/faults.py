"""Fault injection helpers that crash a job at a chosen step to test recovery on restart."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from offblock.sources.storage import Storage


class SimulatedCrash(Exception):
    """A failure injected by a test."""


@contextmanager
def stopping_at(
    owner: object, method: str, when: Callable[..., bool] | None = None
) -> Iterator:
    """Patch ``method`` to crash (on calls matching ``when``, if set) and assert the block fails."""
    original = getattr(owner, method)

    def maybe_crash(*args, **kwargs):
        if when is None or when(*args, **kwargs):
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by"
    ):
        patch.setattr(owner, method, maybe_crash)
        yield


@contextmanager
def tearing_record(name: str) -> Iterator:
    """Crash halfway through a write to a path containing ``name`` and assert the block fails."""
    original_write = Storage.write_bytes

    def write_partial_if_matched(storage: Storage, path: str, content: bytes) -> bool:
        if name in path:
            original_write(storage, path, content[: len(content) // 2])
        return name in path

    with stopping_at(Storage, "write_bytes", write_partial_if_matched):
        yield
