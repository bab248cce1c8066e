"""Memory of the Python workers in which Spark runs the operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_unused() -> None:
    """Hand memory that nothing uses any more back to the system, Arrow's and that of all other objects."""
    pa.default_memory_pool().release_unused()
    # Only glibc has this call; other C libraries return freed memory by themselves.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def returns_memory(run: Task) -> Task:
    """`run` for mapInArrow, with its freed memory released at the end of each task.

    Spark keeps a worker for the tasks of later jobs.  What one job leaves
    reserved there would count against the executor all that time.
    """

    @wraps(run)
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_unused()

    return task
