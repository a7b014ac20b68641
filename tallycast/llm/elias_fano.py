"""Bit-packed and Elias-Fano encoded integers that support vectorised lookups without decompression.

Each structure is a single array of unsigned 64-bit words, so it can be a view into a memory-mapped file.
"""

from collections.abc import Sequence

import numpy as np

from tallycast.llm.arrays import sizes_to_offsets

# Select lookup table: the row for each byte value lists its set-bit positions first, in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    kind="stable",
)


def join_parts(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate arrays of 64-bit integers, prefixed with a header of their count and lengths."""
    header = np.array([len(parts), *map(len, parts)], np.uint64)
    return np.concatenate([header, *(part.view(np.uint64) for part in parts)])


def split_parts(words: np.ndarray) -> list[np.ndarray]:
    """Split the output of `join_parts` into one view per array."""
    n_parts = int(words[0])
    return np.split(words[n_parts + 1 :], np.cumsum(words[1:n_parts].astype(np.int64)))


def _to_words(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view("<u8")


class PackedInts:
    """Integers from 0 to 2^56, bit-packed at the width of the largest value."""

    def __init__(self, words: np.ndarray):
        self.width = int(words[0])
        self._from_each_byte = np.ndarray(
            8 * len(words) - 15, "<i8", words[1:], strides=(1,)
        )

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        """Bit-pack the values. If `width` is given, keep only that many low bits of each."""
        width = int(values.max(initial=0)).bit_length() if width is None else width
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        return np.append(np.uint64(width), _to_words(bits))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        return (self._from_each_byte[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )


class EliasFano:
    """A non-empty, non-decreasing sequence stored in about 2 + log2(mean gap) bits per value.

    The low bits of each value are bit-packed. The high bits identify a bucket and are unary-coded: each
    bucket is a 0 followed by a 1 for every element in it.
    """

    def __init__(self, words: np.ndarray):
        low_words, self._high = split_parts(words)
        self._low = PackedInts(low_words)
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._high))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        width = max(int(values[-1] // len(values)).bit_length() - 1, 0)
        set_positions = (values >> width) + np.arange(1, len(values) + 1)
        high_bits = np.zeros(set_positions[-1] + 1, bool)
        high_bits[set_positions] = True
        return join_parts([PackedInts.encode(values, width), _to_words(high_bits)])

    def __len__(self) -> int:
        return int(self._ones_before[-1])

    def _select(self, ranks: np.ndarray, bit: bool) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` in the high bits, for each zero-based rank k."""
        prefix_counts = self._ones_before if bit else self._zeros_before
        word_indices = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self._high[word_indices] if bit else ~self._high[word_indices]
        local_ranks = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        offsets = np.zeros(len(ranks), np.uint8)
        for half_width, half_dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
            lower_popcount = np.bitwise_count(words.astype(half_dtype))
            is_upper = (local_ranks >= lower_popcount).view(np.uint8)
            local_ranks -= is_upper * lower_popcount
            offsets += is_upper * half_width
            words = (words >> (is_upper * half_width)).astype(half_dtype)
        return (
            64 * word_indices
            + offsets
            + _SET_BIT_POSITIONS.take(8 * words.astype(np.int64) + local_ranks)
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._select(positions, True) - positions - 1
        ) << self._low.width | self._low[positions]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (`len(self)` if none) and an exact-match mask."""
        buckets = np.minimum(targets >> self._low.width, self._zeros_before[-1] - 2)
        low_bits = targets & ((1 << self._low.width) - 1)
        start = self._select(buckets, False) - buckets
        end = self._select(buckets + 1, False) - buckets - 1
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            left = start[active]
            right = end[active]
            target_bits = low_bits[active]
            middle = (left + right) >> 1
            middle_bits = self._low[middle]
            is_equal[active] |= middle_bits == target_bits
            start[active] = left = np.where(middle_bits < target_bits, middle + 1, left)
            end[active] = right = np.where(middle_bits < target_bits, right, middle)
            active = active.compress(left < right)
        return start, is_equal
