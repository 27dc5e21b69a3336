"""A cuckoo filter over 64-bit keys: set membership in about two bytes a key, with deletion."""

from __future__ import annotations

import numpy as np

_SLOTS = 4


class CuckooFilter:
    """Buckets of four 16-bit fingerprints; a key may lie in either of two buckets.

    ``contains`` never misses a key that was inserted and not deleted, and accepts
    a foreign key with a probability of about 1 in 8,000.  Delete only keys that were
    inserted.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        """An empty filter with room for ``n`` keys at a load of at most two thirds."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(n, 1) * 1.5 / _SLOTS))))
        return cls(np.zeros((buckets, _SLOTS), dtype=np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype="<u2").reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.astype("<u2").tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        marks = (keys >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        step = (np.asarray(mark).astype(np.int64) * 0x5BD1E995 >> 3) | 1
        return bucket ^ (step & (len(self.table) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> np.ndarray:
        """Insert keys; returns those for which there was no room."""
        marks, first, second = self._places(keys)
        left = np.arange(len(keys))
        for bucket in (first, second):
            for slot in range(_SLOTS):
                free = left[self.table[bucket[left], slot] == 0]
                _, once = np.unique(bucket[free], return_index=True)
                taken = free[once]
                self.table[bucket[taken], slot] = marks[taken]
                left = np.setdiff1d(left, taken, assume_unique=True)
        return keys[[i for i in left if not self._push(int(first[i]), int(marks[i]))]]

    def _push(self, bucket: int, mark: int) -> bool:
        """Place one fingerprint by moving others to their other bucket; undone if that takes too long."""
        moved = []
        for turn in range(500):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
            slot = turn % _SLOTS
            moved.append((bucket, slot))
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = int(self._other(bucket, mark))
        for at, slot in reversed(moved):
            mark, self.table[at, slot] = int(self.table[at, slot]), mark
        return False

    def delete(self, keys: np.ndarray) -> None:
        for mark, first, second in zip(*self._places(keys)):
            for bucket in (first, second):
                found = np.flatnonzero(self.table[bucket] == mark)
                if len(found):
                    self.table[bucket, found[0]] = 0
                    break
