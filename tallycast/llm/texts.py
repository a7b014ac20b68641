"""Vectorized word tokenization and n-gram hashing over batches of UTF-8 text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallycast.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    sliding_uint64,
    from_binary,
    concat_ranges,
    row_sums,
    run_offsets,
    mix64,
)
from tallycast.llm.frames import make_arrow_udf

WHITE_SPACE = b" \t\n\v\f\r"
BATCH_BYTES = 1 << 19


def byte_class(members: Iterable[int], negated: bool = False) -> bytes:
    """Build a translation table that maps `members` to 1 and all other bytes to 0, or the reverse if `negated`."""
    members = set(members)
    return bytes((byte in members) != negated for byte in range(256))


WORD_BYTES = byte_class(WHITE_SPACE, negated=True)


@dataclass(frozen=True)
class Spans:
    """Non-empty byte ranges in a batch, such as words. `bounds` holds each text's offsets into the span arrays."""

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        n_blocks = (self.sizes + 7) >> 3
        block_offsets = sizes_to_offsets(n_blocks)
        byte_offsets = 8 * concat_ranges(0, n_blocks)
        blocks = sliding_uint64(self.data)[
            np.repeat(self.starts, n_blocks) + byte_offsets
        ]
        blocks[block_offsets[1:] - 1] <<= (8 * (-self.sizes & 7)).view(np.uint64)
        sums = row_sums(
            mix64(blocks + byte_offsets.view(np.uint64) * GOLDEN_RATIO), block_offsets
        )
        return sums + self.sizes.view(np.uint64) * GOLDEN_RATIO

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of `width` spans starting at each span, truncated at the end of its text."""
        padded_offsets = sizes_to_offsets(self.counts + width - 1)
        positions = concat_ranges(padded_offsets[:-1], self.counts)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[positions] = self.hashes()
        windows = padded[: padded_offsets[-1]]
        for step in range(1, width):
            windows = (windows ^ (windows >> 29)) * GOLDEN_RATIO + padded[
                step : step + len(windows)
            ]
        return mix64(windows[positions])


class TextBatch:
    """A batch of texts in one contiguous byte buffer. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.data, self.bounds = from_binary(texts)

    def __len__(self) -> int:
        return len(self.texts)

    def flags(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a `byte_class` table."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a `byte_class` table."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.flags(class_table)), self.bounds)
        )

    def runs(self, class_table: bytes) -> Spans:
        """Return the maximal runs of bytes within each text that match a `byte_class` table."""
        in_class = self.flags(class_table)
        continues_run = np.zeros(len(in_class) + 1, bool)
        continues_run[1:-1] = in_class[1:] & in_class[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(in_class & ~continues_run[:-1])
        ends = np.flatnonzero(in_class & ~continues_run[1:]) + 1
        return Spans(
            self.data, starts, ends - starts, np.searchsorted(starts, self.bounds)
        )

    @cached_property
    def words(self) -> Spans:
        """Word spans, delimited by ASCII whitespace."""
        return self.runs(WORD_BYTES)


def iter_text_batches(texts: pa.Array) -> Iterator[TextBatch]:
    """Split a column into batches sized for the CPU cache. Individual texts are never split."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    for start, end in pairwise(run_offsets(byte_offsets // BATCH_BYTES)):
        yield TextBatch(texts[start:end])


def make_text_udf(
    function: Callable[[TextBatch], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that returns one value per text in a `TextBatch`."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(batch) for batch in iter_text_batches(texts)])

    return make_arrow_udf(apply, return_type)
