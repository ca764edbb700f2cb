"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm (Belazzougui et al., 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHash:
    """A collision-free mapping of ``n`` distinct keys onto ``range(n)``. Unknown keys map to an arbitrary slot.

    The first hash selects a bucket. Each bucket stores either the seed of a second hash that maps its keys to free
    slots or, if it has a single key, the bitwise complement of that key's slot.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        if not keys or len(set(keys)) < len(keys):
            raise ValueError("the keys must be distinct, and there must be some")
        self._size = size = len(keys)
        buckets: list[list[bytes]] = [[] for _ in keys]
        for key in keys:
            buckets[xxh3_64_intdigest(key) % size].append(key)

        self._seeds = [0] * size
        free_slots = set(range(size))
        for index, bucket in sorted(enumerate(buckets), key=lambda item: -len(item[1])):
            if len(bucket) == 1:
                self._seeds[index] = ~free_slots.pop()
            elif bucket:
                self._seeds[index] = self._displace(bucket, free_slots)

    def _displace(self, bucket: Sequence[bytes], free_slots: set[int]) -> int:
        for seed in count(1):
            slots = {xxh3_64_intdigest(key, seed) % self._size for key in bucket}
            if len(slots) == len(bucket) and slots <= free_slots:
                free_slots.difference_update(slots)
                return seed

    def slot(self, key: bytes) -> int:
        seed = self._seeds[xxh3_64_intdigest(key) % self._size]
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self._size
