"""Elias-Fano coding of a non-decreasing list of whole numbers.

Each number is split: its low bits are stored as they are, its high part as
the gap to the one before in unary.  That takes about two bits a number plus
the low bits, near the least possible.  The bit position of every 256th
number is kept as a sample, so any single number is found without decoding
the others.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<IQB")
SAMPLE = 256
ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint8)


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing values below 2**63 as one byte string."""
    values = np.asarray(values, dtype=np.int64)
    n = len(values)
    if not n:
        return HEADER.pack(0, 0, 0)
    low_bits = max(0, int(values[-1] // n).bit_length() - 1)
    ones = (values >> low_bits) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
    high[ones] = 1
    low = (values[:, None] >> np.arange(low_bits)) & 1
    return b"".join([
        HEADER.pack(n, len(high), low_bits),
        ones[::SAMPLE].astype("<u4").tobytes(),
        np.packbits(high, bitorder="little").tobytes(),
        np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
    ])


class EliasFano:
    """Read access to an encoded list."""

    def __init__(self, data: bytes):
        self.n, n_high, self.low_bits = HEADER.unpack_from(data)
        at = HEADER.size
        n_samples = -(-self.n // SAMPLE)
        self.samples = np.frombuffer(data, dtype="<u4", count=n_samples, offset=at)
        at += 4 * n_samples
        n_bytes = -(-n_high // 8)
        self.high = np.frombuffer(data, dtype=np.uint8, count=n_bytes, offset=at)
        self.low = np.frombuffer(data, dtype=np.uint8, offset=at + n_bytes)

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """The i-th number, from its sample and a short scan."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start = int(self.samples[i // SAMPLE])
        left = i % SAMPLE
        byte = start // 8
        bits = int(self.high[byte]) >> (start % 8) << (start % 8)
        while ONES[bits] <= left:
            left -= int(ONES[bits])
            byte += 1
            bits = int(self.high[byte])
        for _ in range(left):
            bits &= bits - 1
        one = 8 * byte + (bits & -bits).bit_length() - 1
        at = i * self.low_bits
        span = int.from_bytes(self.low[at // 8:(at + self.low_bits + 7) // 8].tobytes(), "little")
        return (one - i) << self.low_bits | (span >> at % 8) & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        """Every number at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        low = np.unpackbits(self.low, bitorder="little")[:self.n * self.low_bits].reshape(self.n, self.low_bits)
        return ((ones - np.arange(self.n)) << self.low_bits) | (low.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1, dtype=np.int64)
