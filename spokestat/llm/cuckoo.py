"""A cuckoo filter over 64-bit hashes: a compact set with deletion and rare false positives."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 1000


def _first_of_each(buckets: np.ndarray) -> np.ndarray:
    """Positions of the first entry for every bucket, so that no slot is written twice at once."""
    return np.unique(buckets, return_index=True)[1]


class CuckooFilter:
    """Every hash is kept as a 16-bit tag in one of its two buckets of four slots."""

    def __init__(self, capacity: int, table: bytes | None = None):
        size = 1 << max(2, int(np.ceil(np.log2(max(1, capacity) / (SLOTS * 0.8)))))
        self.table = (np.zeros((size, SLOTS), np.uint16) if table is None
                      else np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return buckets ^ ((tags.astype(np.int64) * 0x5BD1E995) & (len(self.table) - 1))

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = hashes.astype(np.int64).view(np.uint64)
        tags = np.maximum(bits >> np.uint64(48), 1).astype(np.uint16)
        return tags, (bits & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        tags, buckets = self._places(hashes)
        return ((self.table[buckets] == tags[:, None]).any(axis=1)
                | (self.table[self._other(buckets, tags)] == tags[:, None]).any(axis=1))

    def add(self, hashes: np.ndarray) -> bool:
        """Insert every hash; False if the filter is too full, which leaves it unusable."""
        tags, buckets = self._places(hashes)
        for move in range(MAX_MOVES):
            for slot in range(SLOTS):
                free = np.flatnonzero(self.table[buckets, slot] == 0)
                placed = free[_first_of_each(buckets[free])]
                self.table[buckets[placed], slot] = tags[placed]
                tags, buckets = np.delete(tags, placed), np.delete(buckets, placed)
            if not len(tags):
                return True
            if move:  # the second bucket is full too: take the place of another tag
                slot = move % SLOTS
                pushed = _first_of_each(buckets)
                tags[pushed], self.table[buckets[pushed], slot] = self.table[buckets[pushed], slot], tags[pushed]
            buckets = self._other(buckets, tags)
        return False

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were added before, one tag for each."""
        tags, buckets = self._places(hashes)
        for buckets in (buckets, self._other(buckets, tags)):
            for slot in range(SLOTS):
                match = np.flatnonzero((self.table[buckets, slot] == tags) & (tags > 0))
                taken = match[_first_of_each(buckets[match])]
                self.table[buckets[taken], slot] = 0
                tags[taken] = 0
