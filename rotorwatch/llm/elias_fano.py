"""Elias-Fano encoding of n sorted integers in a range u, using about 2 + log2(u / n) bits each.

The low bits of each value are stored verbatim. The high bits are unary-coded: value `i` sets bit
`high + i` of a bit vector. Reading value `i` is therefore a `select` query for the i-th set bit.
The position of every 256th set bit is sampled, so scans start from the nearest preceding sample.

    header | sampled positions (uint32) | low bits | high bits        (all little-endian)
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE_EVERY = 256
# Keeps bit vector positions within 32 bits; the vector uses fewer than three bits per value.
MAX_VALUES = 1 << 30
# The number of values, the first value, and the number of low bits.
_HEADER = struct.Struct("<IqI")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of signed 64-bit integers."""
    values = np.asarray(values, "<i8")
    count = len(values)
    if count > MAX_VALUES or np.any(values[1:] < values[:-1]):
        raise ValueError(f"expected up to {MAX_VALUES} values in ascending order")
    if not count:
        return _HEADER.pack(0, 0, 0)
    offsets = (values - values[0]).view("<u8")
    low_width = max((int(offsets[-1]) // count).bit_length() - 1, 0)
    bits = np.unpackbits(
        offsets.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
    )
    positions = (offsets >> low_width).astype(np.int64) + np.arange(count)
    high_bits = np.zeros(positions[-1] + 1, bool)
    high_bits[positions] = True
    return b"".join(
        [
            _HEADER.pack(count, values[0], low_width),
            positions[::SAMPLE_EVERY].astype("<u4").tobytes(),
            np.packbits(bits[:, :low_width], bitorder="little").tobytes(),
            np.packbits(high_bits, bitorder="little").tobytes(),
        ]
    )


class EliasFano:
    """Random access to an Elias-Fano sequence without decoding it in full."""

    def __init__(self, encoded: bytes) -> None:
        self._count, self._first, self._low_width = _HEADER.unpack_from(encoded)
        sample_bytes = 4 * -(-self._count // SAMPLE_EVERY)
        low_bytes = -(-self._count * self._low_width // 8)
        body = np.frombuffer(encoded, np.uint8)[_HEADER.size :]
        samples, self._lows, self._highs = np.split(
            body, [sample_bytes, sample_bytes + low_bytes]
        )
        self._samples = samples.view("<u4")

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.between(index, index + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range [`start`, `stop`)."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"no values {start} to {stop} among {self._count}")
        if start == stop:
            return np.zeros(0, np.int64)
        width = self._low_width
        bits = np.zeros((stop - start, 64), np.uint8)
        bits[:, :width] = _unpack_bits(self._lows, start * width, stop * width).reshape(
            len(bits), width
        )
        low_bits = np.packbits(bits, bitorder="little").view("<u8")
        high_bits = (self._select(start, stop) - np.arange(start, stop)).astype(
            np.uint64
        )
        return (high_bits << width | low_bits).view(np.int64) + self._first

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of the set bits with ranks in [`start`, `stop`)."""
        start_sample, offset = divmod(start, SAMPLE_EVERY)
        end_sample = -(-stop // SAMPLE_EVERY)
        begin = int(self._samples[start_sample])
        end = (
            int(self._samples[end_sample])
            if end_sample < len(self._samples)
            else 8 * len(self._highs)
        )
        positions = np.flatnonzero(_unpack_bits(self._highs, begin, end)) + begin
        return positions[offset : offset + stop - start]


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    aligned_bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return aligned_bits[start % 8 :][: stop - start]
