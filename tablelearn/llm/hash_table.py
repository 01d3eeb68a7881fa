"""A hash table backed by two flat arrays, for cheap broadcasting and vectorised lookups and inserts."""

from __future__ import annotations

import numpy as np

NOT_FOUND = -1


class HashTable:
    """Maps up to ``capacity`` 64-bit hashes to non-negative integers using linear probing."""

    def __init__(self, capacity: int, dtype: type = np.int64) -> None:
        self.capacity = capacity
        self.size = 0
        self._keys = np.zeros(2 ** max(2 * capacity - 1, 1).bit_length(), np.uint64)
        self._values = np.full(len(self._keys), NOT_FOUND, dtype)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashTable:
        """Build a table with a low load factor so that lookups of missing keys terminate quickly."""
        table = cls(max(2 * len(keys), 2**12), values.dtype)
        table.add(keys, values)
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``NOT_FOUND`` if the key is missing."""
        slots = self._wrap(keys.view(np.int64))
        result = self._values[slots]
        pending = np.flatnonzero((self._keys[slots] != keys) & (result != NOT_FOUND))
        slots = slots[pending]
        while len(pending):
            slots = self._wrap(slots + 1)
            result[pending] = values = self._values[slots]
            is_collision = (self._keys[slots] != keys[pending]) & (values != NOT_FOUND)
            pending = pending[is_collision]
            slots = slots[is_collision]
        return result

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if self.size + len(keys) > self.capacity:
            raise OverflowError(f"The table has room for {self.capacity} keys")
        self.size += len(keys)
        slots = self._wrap(keys.view(np.int64))
        while len(keys):
            is_free = self._values[slots] == NOT_FOUND
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._wrap(slots[~inserted] + 1)

    def _wrap(self, slots: np.ndarray) -> np.ndarray:
        return slots & (len(self._keys) - 1)
