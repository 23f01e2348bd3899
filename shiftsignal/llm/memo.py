"""A cache for the hot loops of a task."""

from collections.abc import Callable, Hashable


class BoundedCache(dict):
    """Computes a missing key's value, and starts afresh when full. A hit is a plain dict lookup."""

    def __init__(self, compute: Callable, capacity: int):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable):
        if len(self) >= self._capacity:
            self.clear()
        self[key] = value = self._compute(key)
        return value
