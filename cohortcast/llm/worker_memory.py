"""What a Python worker remembers from task to task.

Spark reuses its Python workers, so words learned in one task are known in the
next. A worker keeps the state of one operator only: when another begins,
the former's is dropped, and a job of many stages needs no more memory than
its largest. Memory that is free goes back to the system at the end of a task:
allocators would keep it for that worker alone, while others beside it need more.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterator
from functools import wraps
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")
_HELD: dict[Hashable, object] = {}


def remembered(key: Hashable, make: Callable[[], T]) -> T:
    if key not in _HELD:
        forget()
        _HELD[key] = make()
    return _HELD[key]


def forget() -> None:
    """Drop what the worker remembers."""
    if _HELD:
        _HELD.clear()
        gc.collect()  # encoders and their memories refer to each other
        release()


def release() -> None:
    """Give free memory back to the system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # what Python and NumPy have freed


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task over batches that gives its memory back after the last one."""

    @wraps(task)
    def run(batches):
        yield from task(batches)
        release()

    return run


def forgetful(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A ``releasing`` task that remembers nothing, and drops what other operators have left in its worker."""

    @wraps(task)
    def run(batches):
        forget()
        yield from task(batches)
        release()

    return run


class Remembering(dict):
    """A dictionary that computes missing values, and starts anew when it holds ``most`` entries."""

    def __init__(self, compute: Callable[[str], object], most: int, longest: int = 64):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def __missing__(self, text: str):
        value = self.compute(text)
        if len(text) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[text] = value
        return value
