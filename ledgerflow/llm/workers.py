"""Memory of the Python workers that Spark keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import pyarrow as pa


def lean[**P, R](work: Callable[P, R]) -> Callable[P, R]:
    """``work`` on Arrow data that afterwards gives freed memory back to the system.

    Arrow would keep it for its next data. Each worker of an executor would then hold as much as its largest task ever took, also while idle.
    """

    @wraps(work)
    def done(*args: P.args, **kwargs: P.kwargs) -> R:
        pa.default_memory_pool().release_unused()
        try:
            return work(*args, **kwargs)
        finally:
            pa.default_memory_pool().release_unused()

    return done
