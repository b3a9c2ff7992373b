"""Elias-Fano coding of non-decreasing numbers, with constant-time selection.

Each number is split: its low bits are stored as they are, its high part as a
one in a bit vector at position ``high + index``.  ``n`` numbers up to ``u``
take about ``2 + log2(u / n)`` bits each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE = 64


@dataclass
class EliasFano:
    """An encoded sequence; the fields are what a file has to keep."""

    size: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes  # 32-bit positions, in the bit vector, of every 64th one

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits)
        low = np.packbits((values[:, None] >> shifts & 1).astype(np.uint8), bitorder="little")
        ones = (values >> low_bits) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, low.tobytes(), np.packbits(bits, bitorder="little").tobytes(),
                   ones[::SAMPLE].astype("<u4").tobytes())

    def decode(self) -> np.ndarray:
        """All numbers."""
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little")
        high = np.flatnonzero(bits)[:self.size] - np.arange(self.size)
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.size * self.low_bits,
                            bitorder="little").reshape(self.size, self.low_bits)
        return (high << self.low_bits) + low @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, index: int) -> int:
        """One number: from the nearest sampled one, count ones up to it."""
        at = int(np.frombuffer(self.samples, "<u4")[index // SAMPLE])
        left = index % SAMPLE
        byte, skip = divmod(at, 8)
        window = self.high[byte] >> skip
        while (ones := window.bit_count()) <= left:
            left -= ones
            byte, skip = byte + 1, 0
            window = self.high[byte]
        for _ in range(left):
            window &= window - 1
        position = byte * 8 + skip + (window & -window).bit_length() - 1
        first = index * self.low_bits
        chunk = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8], "little")
        return (position - index << self.low_bits) | (chunk >> first % 8 & (1 << self.low_bits) - 1)
