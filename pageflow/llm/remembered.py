"""Results that a worker remembers, within bounded memory."""

from __future__ import annotations

from collections.abc import Callable
from sys import getsizeof

#: Larger results are computed each time.
MOST_BYTES_OF_ONE = 1000


class Remembered(dict):
    """A function's results by argument, in ``most_bytes`` at most.

    When half of that is full, what was not asked for since the last time is forgotten.
    """

    def __init__(self, compute: Callable, most_bytes: int):
        super().__init__()
        self.compute = compute
        self.half = most_bytes // 2
        self.bytes = 0
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        # 100 for the entry itself, with the free places that a dict holds ready.
        size = getsizeof(key) + getsizeof(value) + 100
        if size < MOST_BYTES_OF_ONE:
            if self.bytes + size > self.half:
                self.older = dict(self)
                self.clear()
                self.bytes = 0
            self[key] = value
            self.bytes += size
        return value
