"""Sorted integers in little more than two bits each beyond the logarithm of their mean distance."""

from __future__ import annotations

import numpy as np


# _ONES[b, k]: the place of the one number k, from 0, in byte b.
_ONES = np.argsort(np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little") == 0, axis=1,
                   kind="stable")


class EliasFano:
    """A sorted sequence: the low bits of each value in an array, the high parts in unary as one bit vector.

    In the bit vector value ``i`` with high part ``h`` is a one at place
    ``i + h``. The zeros mark where a high part ends, so the values of one high
    part are found without looking at others.
    """

    def __init__(self, low: np.ndarray, bits: np.ndarray, zeros: np.ndarray, shift: int, size: int):
        self.low, self.bits, self.zeros, self.shift, self.size = low, bits, zeros, shift, size

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values``: sorted, unsigned 64-bit, without repeats."""
        size = len(values)
        top = int(values[-1]) if size else 0
        shift = max(0, (top // max(1, size)).bit_length() - 1)
        high = (values >> np.uint64(shift)).astype(np.int64)
        places = high + np.arange(size)
        bits = np.zeros((int(places[-1]) // 64 + 2 if size else 1) * 64, dtype=np.uint8)
        bits[places] = 1
        packed = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = np.append(0, np.cumsum(64 - np.bitwise_count(packed).astype(np.int64)))
        kind = np.uint64 if shift > 32 else np.uint32 if shift > 16 else np.uint16
        low = (values & np.uint64((1 << shift) - 1)).astype(kind)
        return cls(low, packed, zeros, shift, size)

    def _behind_zero(self, number: np.ndarray) -> np.ndarray:
        """How many values stand before the zero of this number, counted from 1; none before zero 0."""
        word = np.clip(np.searchsorted(self.zeros, number) - 1, 0, len(self.bits) - 1)
        # First the byte of the word that has this zero, then its place in the byte.
        inverse = (~self.bits[word]).view(np.uint8).reshape(-1, 8)
        counts = np.cumsum(np.bitwise_count(inverse), axis=1, dtype=np.int64)
        wanted = number - self.zeros[word]
        byte = np.minimum((counts < wanted[:, None]).sum(axis=1), 7)
        row = np.arange(len(number))
        own = inverse[row, byte]
        place = 8 * byte + _ONES[own, wanted - 1 - counts[row, byte] + np.bitwise_count(own)]
        return np.where(number > 0, 64 * word + place + 1 - number, 0)

    def _locate(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each value's successor, and whether the value itself is there."""
        high = (wanted >> np.uint64(self.shift)).astype(np.int64)
        last = int(self.zeros[-1])
        inside = high < last
        high = np.minimum(high, last - 1)
        low = wanted & np.uint64((1 << self.shift) - 1)
        at, behind = self._behind_zero(high), self._behind_zero(high + 1)
        # Values may crowd in one high part, so its low bits are searched by halves.
        end = behind.copy()
        rest = np.flatnonzero(at < end)
        while len(rest):
            middle = (at[rest] + end[rest]) // 2
            smaller = self.low[middle] < low[rest]
            at[rest[smaller]] = middle[smaller] + 1
            end[rest[~smaller]] = middle[~smaller]
            rest = rest[at[rest] < end[rest]]
        return np.where(inside, at, self.size), inside & (at < behind) & (self.low[np.minimum(at, self.size - 1)] == low)

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """For each wanted value the place of the least value that is not smaller."""
        return self._locate(wanted)[0]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted value, or -1."""
        if not self.size or not len(wanted):
            return np.full(len(wanted), -1)
        at, found = self._locate(wanted)
        return np.where(found, at, -1)
