"""Fault injection helpers that simulate a process crash at a chosen step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock


class Crash(Exception):
    """A failure injected by a test."""


@contextmanager
def crashing(
    owner: object, name: str, when: Callable[..., bool] | None = None
) -> Iterator[None]:
    """Patch a function to raise ``Crash``, either always or if its arguments satisfy ``when``."""
    original = getattr(owner, name)

    def wrapper(*args: object, **kwargs: object) -> object:
        if when is None or when(*args, **kwargs):
            raise Crash(f"Crash in {name}")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, wrapper):
        yield
