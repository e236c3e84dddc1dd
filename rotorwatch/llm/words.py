"""Vectorised word splitting, with words stored as offsets into concatenated UTF-8 texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rotorwatch.llm.batches import binary_array, boundaries, buffers

# ASCII letters and digits, and every byte of a non-ASCII character.
_WORD_BYTES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
# Entry n (0 to 8) selects the first n bytes of a little-endian integer.
BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts. Word `i` is `data[starts[i]:ends[i]]`.

    Text `t` covers the bytes `text_bounds[t]:text_bounds[t + 1]` and the words
    `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    inside: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on non-alphanumeric ASCII characters."""
        data, text_bounds = buffers(texts)
        in_word = np.frombuffer(data.tobytes().translate(_WORD_BYTES), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            in_word,
            text_bounds,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def opens_text(self) -> np.ndarray:
        """Return a mask selecting the first word of each text."""
        is_first = np.zeros(len(self) + 1, bool)
        is_first[self.bounds] = True
        return is_first[:-1]

    def per_text(self, reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-word values by text, returning 0 for texts without words."""
        has_words = self.counts() > 0
        result = np.zeros(len(has_words), values.dtype)
        result[has_words] = reduction.reduceat(values, self.bounds[:-1][has_words])
        return result

    def values(self) -> pa.Array:
        """Return the words as UTF-8 bytes."""
        return binary_array(self.data[self.inside], boundaries(self.ends - self.starts))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as an integer."""
        return self._eight_bytes(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a feature hash of each word's length and its first and last eight bytes."""
        suffixes = self._eight_bytes(np.maximum(self.starts, self.ends - 8))
        return mix64(
            mix64(self.heads()) + suffixes + (self.ends - self.starts).astype(np.uint64)
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each run of selected words within a text."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.bounds] = False
        return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
            mask & ~continues_run[1:]
        )

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return runs of selected words per text, as `start` and exclusive `end` in code points."""
        first_words, last_words = self.runs(mask)
        text_indices = np.searchsorted(self.bounds, first_words, "right") - 1
        offsets = np.stack(
            [
                self.text_bounds[text_indices],
                self.starts[first_words],
                self.ends[last_words],
            ]
        )
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = offsets - np.searchsorted(continuation_bytes, offsets)
        spans = pa.StructArray.from_arrays(
            [start - text_start, end - text_start], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(first_words, self.bounds), spans
        )

    def _eight_bytes(self, offsets: np.ndarray) -> np.ndarray:
        """Read up to eight bytes of each word as an integer, starting at `offsets` in `data`."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        sliding_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        return (
            sliding_windows[offsets]
            & BYTE_PREFIX_MASKS[np.minimum(self.ends - offsets, 8)]
        )
