"""Helpers for patching a function in one test without affecting concurrent background jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from unittest import mock


@contextmanager
def replaced(owner: object, name: str, stand_in: Callable) -> Iterator[None]:
    """Redirect calls to ``stand_in`` within this block and in threads that inherit its context."""
    active_impl = ContextVar(name, default=getattr(owner, name))
    token = active_impl.set(stand_in)
    try:
        with mock.patch.object(
            owner, name, lambda *args, **kwargs: active_impl.get()(*args, **kwargs)
        ):
            yield
    finally:
        active_impl.reset(token)


def forbid_calls(owner: object, name: str) -> AbstractContextManager[None]:
    return replaced(
        owner, name, mock.Mock(side_effect=AssertionError(f"{name} was called"))
    )
