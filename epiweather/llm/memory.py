"""A bounded memory for results that are costly to compute and often asked for again."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

Key, Value = TypeVar("Key"), TypeVar("Value")


class Remembered(dict[Key, Value]):
    """Results of ``compute`` by key, at most twice ``room`` of them.

    When ``room`` results are new, those not asked for since the last time are
    forgotten. Frequent keys therefore stay, however many rare ones pass by.
    """

    def __init__(self, compute: Callable[[Key], Value], room: int):
        super().__init__()
        self.compute, self.room, self.older = compute, room, {}

    def __missing__(self, key: Key) -> Value:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.room:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
