"""A bounded memory of computed values."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


#: Longer texts are rarely met again, and memory would have no bound if they were kept.
LONGEST_KEY = 40


class Memory(dict):
    """Computes missing values and keeps those used lately: between ``limit`` and twice as many, but no long keys."""

    def __init__(self, compute: Callable[[Any], Any], limit: int) -> None:
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key: Any) -> Any:
        if len(key) > LONGEST_KEY:
            return self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value
