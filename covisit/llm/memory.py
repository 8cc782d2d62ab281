"""Bounded memory of computed values, for words that occur again and again."""

from __future__ import annotations

from collections.abc import Callable

# Texts that a Python worker encodes at a time, of the thousands that an Arrow batch may hold.
SLICE = 256


class Recent(dict):
    """``recent[key]`` computes a value once and keeps it while it is in use.

    There are two generations of at most ``size`` keys. When the newer one is full it becomes the
    older, from which keys that are asked for again come back; the rest goes with the next change.
    """

    def __init__(self, compute: Callable, size: int = 100_000):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value
