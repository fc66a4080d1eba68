"""Binary fuse filters: immutable sets of 64-bit digests at about nine bits each.

A digest picks one slot in each of three neighbouring segments; the filter
holds it when the XOR of the three bytes there is the digest's fingerprint.
All digests of the set are found; one in 256 others is found wrongly.  The
slots are solved by peeling: a slot used by one digest only fixes that digest
last, so digests are removed in waves and assigned in the opposite order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from salesmart.llm.word_hashes import mix


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment: int  # slots per segment, a power of two
    slots: np.ndarray

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(the three slots of each digest, its fingerprint)."""
        h = mix(digests + np.uint64(self.seed))
        starts = np.uint64(len(self.slots) - 2 * self.segment)
        first = ((h >> np.uint64(32)) * starts) >> np.uint64(32)
        within, size = np.uint64(self.segment - 1), np.uint64(self.segment)
        second = (first + size) ^ ((h >> np.uint64(18)) & within)
        third = (first + size + size) ^ (h & within)
        return np.stack([first, second, third], axis=1).astype(np.int64), (h ^ (h >> np.uint64(32))).astype(np.uint8)

    def holds(self, digests: np.ndarray) -> np.ndarray:
        places, print_ = self._places(digests)
        return np.bitwise_xor.reduce(self.slots[places], axis=1) == print_

    def to_bytes(self) -> bytes:
        return np.array([self.seed, self.segment], np.int64).tobytes() + self.slots.tobytes()

    @staticmethod
    def from_bytes(data: bytes) -> FuseFilter:
        seed, segment = np.frombuffer(data, np.int64, 2)
        return FuseFilter(int(seed), int(segment), np.frombuffer(data, np.uint8, offset=16))


def build_fuse_filter(digests: np.ndarray) -> FuseFilter:
    """A filter of all ``digests`` (repeats allowed, none allowed)."""
    digests = np.unique(digests.astype(np.uint64))
    n = max(2, len(digests))
    segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    size = (max(1, math.ceil(room / segment) - 2) + 2) * segment
    for seed in range(1, 1000):
        filter_ = FuseFilter(seed, segment, np.zeros(size, np.uint8))
        places, print_ = filter_._places(digests)
        waves = _peel(places, size)
        if waves is not None:
            for keys, alone in reversed(waves):
                # The digest's own slot is still zero, so it can be part of the XOR.
                filter_.slots[alone] = print_[keys] ^ np.bitwise_xor.reduce(filter_.slots[places[keys]], axis=1)
            return filter_
    raise RuntimeError("no seed separates the digests")


def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Waves of (digest numbers, the slot each has to itself), or None if some always share all slots."""
    count = np.bincount(places.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)  # XOR of the digests at a slot: the digest itself once it is alone
    for k in range(3):
        np.bitwise_xor.at(owner, places[:, k], np.arange(len(places)))
    waves, left, check = [], len(places), np.flatnonzero(count == 1)
    while len(check):
        keys, at = np.unique(owner[check], return_index=True)
        waves.append((keys, check[at]))
        left -= len(keys)
        touched = places[keys].ravel()
        np.subtract.at(count, touched, 1)
        np.bitwise_xor.at(owner, touched, np.repeat(keys, 3))
        touched = np.unique(touched)
        check = touched[count[touched] == 1]
    return waves if not left else None
