"""Elias-Fano coding of non-decreasing numbers with constant-time access.

``n`` numbers up to ``u`` take about ``2 + log2(u / n)`` bits each.  The low bits of every number lie in a
packed array; the high bits are unary gaps in a bit vector, where the i-th set bit gives number i.
"""

from __future__ import annotations

import struct

import numpy as np

#: One position is stored for so many set bits; a lookup scans on from there.
SAMPLE = 256
_HEAD = struct.Struct("<QQB7x")


def _pack(bits: np.ndarray) -> bytes:
    return np.packbits(bits, bitorder="little").tobytes()


def encode(values: np.ndarray) -> bytes:
    """Code a non-decreasing array of unsigned 64-bit numbers."""
    values = np.asarray(values, np.uint64)
    count, top = len(values), int(values[-1]) if len(values) else 0
    low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
    high[ones] = 1
    samples = ones[::SAMPLE].astype("<u8").tobytes()
    return _HEAD.pack(count, len(high), low_bits) + samples + _pack(low.astype(np.uint8).ravel()) + _pack(high)


class Sequence:
    """Reads coded numbers in place: one at a time with ``[i]``, or all of them."""

    def __init__(self, data: bytes | memoryview) -> None:
        data = memoryview(data)
        self.count, self.high_size, self.low_bits = _HEAD.unpack_from(data)
        samples = -(-self.count // SAMPLE)
        low_bytes = -(-self.count * self.low_bits // 8)
        at = _HEAD.size
        self.samples = np.frombuffer(data, "<u8", samples, at)
        at += 8 * samples
        self.low = np.frombuffer(data, np.uint8, low_bytes, at)
        at += low_bytes
        self.high = np.frombuffer(data, np.uint8, -(-self.high_size // 8), at)
        self.size = at + len(self.high)

    def __len__(self) -> int:
        return self.count

    def _select(self, i: int) -> int:
        """Position of the i-th set bit of the high part."""
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        word = int(self.high[byte]) >> (at % 8) << (at % 8)
        while (ones := word.bit_count()) <= left:
            left -= ones
            byte += 1
            word = int(self.high[byte])
        for _ in range(left):
            word &= word - 1
        return byte * 8 + (word & -word).bit_length() - 1

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        first = i * self.low_bits
        part = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return (self._select(i) - i) << self.low_bits | (part >> first % 8) & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        """Every number, as unsigned 64-bit integers."""
        ones = np.flatnonzero(np.unpackbits(self.high, count=self.high_size, bitorder="little"))
        high = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little")
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return high | (bits.reshape(self.count, self.low_bits).astype(np.uint64) @ weights if self.low_bits else np.uint64(0))
