"""Exact substring deduplication: find and remove repeated byte strings of a given length using suffix arrays.

A corpus-wide suffix array would not fit in one task, so the *windows* of that length are partitioned so
that identical windows land in the same shard. A window's *anchor* (minimizer) is the minimum hash of its
shorter substrings, and consecutive windows with the same anchor are shuffled together as a *segment*.

1. Count anchors without shuffling any text. A window whose anchor occurs only once cannot repeat.
2. Deduplicate identical segments map-side. They are marked as repeats in full, and one copy is retained.
3. Split skewed anchors (too many distinct segments, as with boilerplate) using progressively longer
   anchors, up to the full window, and deduplicate again.
4. Build a suffix array per shard, in which identical windows are adjacent and share a long common prefix.

Hashes only determine a window's shard. Repeats are detected by comparing bytes.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    flag_run_starts,
    sliding_uint64,
    concat_ranges,
    row_sums,
    to_lists,
)
from tallycast.llm.frames import (
    ROW_KEY,
    make_arrow_udf,
    join_on_row_key,
    join_skewed,
    row_key,
    checkpoint_and_clean_shuffle,
)
from tallycast.llm.suffix_array import build_permuted_lcp_array, build_suffix_array
from tallycast.llm.texts import TextBatch, make_text_udf
from tallycast.plans.execution import (
    repartition_for_compute,
    target_partition_count,
    union_all,
)
from tallycast.plans.joins import broadcast_if_small

SHARD_BYTES = 1 << 20
ANCHORS_PER_SHARD = 8
WINDOWS_PER_STEP = 1 << 15
# This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"

SPANS_TYPE = "array<struct<start: long, end: long>>"
_SEGMENT_RANGES_TYPE = (
    "array<struct<anchor: long, offset: long, size: long, uses: long>>"
)
_LOCATION_SCHEMA = "id_hash long, text_hash long, start long"
_SEGMENT_SCHEMA = f"{_LOCATION_SCHEMA}, copies long, anchor long, uses long, content binary, digest binary"


def _anchor_sizes(window: int) -> list[int]:
    """Return increasing anchor sizes, from about a sixth of the window up to the full window."""
    sizes = [max(window // 6, min(window, 8))]
    while sizes[-1] < window:
        sizes.append(window - (window - sizes[-1]) // 4)
    return sizes


def _substring_hashes(data: bytes, size: int) -> np.ndarray:
    """Hash the `size`-byte substring at each position, using prefix doubling."""
    hashed_size = min(size, 8)
    hashes = sliding_uint64(data)[: len(data) - hashed_size + 1] << np.uint64(
        64 - 8 * hashed_size
    )
    while True:
        mixed = (hashes ^ (hashes >> 29)) * GOLDEN_RATIO
        if hashed_size == size:
            return mixed
        step = min(hashed_size, size - hashed_size)
        hashes = mixed[:-step] + hashes[step:]
        hashed_size = hashed_size + step


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _segment_batch(batch: TextBatch, window: int, anchor_size: int) -> pa.Array:
    """Return each text's segment ranges. `uses` is 2 if the anchor recurs in a segment (a possible self-repeat)."""
    range_chunks = [np.empty((4, 0), np.int64)]
    for base in range(0, len(batch.data) - window + 1, WINDOWS_PER_STEP):
        hashes = _substring_hashes(
            batch.data[base : base + WINDOWS_PER_STEP + window - 1], anchor_size
        )
        anchors = _sliding_minimum(hashes, window - anchor_size + 1)
        is_run_start = flag_run_starts(anchors)
        anchor_recurs = np.append(
            (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:], False
        )
        text_starts = batch.bounds[
            slice(*np.searchsorted(batch.bounds, [base, base + len(anchors)]))
        ]
        is_run_start[text_starts - base] = True
        # Periodic text keeps the same anchor indefinitely, so also split runs every `window` windows.
        run_starts = np.flatnonzero(is_run_start)
        n_parts = -(-np.diff(run_starts, append=len(anchors)) // window)
        local_starts = np.repeat(run_starts, n_parts) + window * concat_ranges(
            0, n_parts
        )
        ends = np.append(local_starts[1:], len(anchors)) + window - 1
        uses = 1 + np.logical_or.reduceat(anchor_recurs, local_starts)
        range_chunks.append(
            np.stack(
                [
                    anchors[local_starts].view(np.int64),
                    base + local_starts,
                    base + ends,
                    uses,
                ]
            )
        )
    anchors, starts, ends, uses = np.concatenate(range_chunks, axis=1)
    row_indices = np.searchsorted(batch.bounds, starts, side="right") - 1
    sizes = np.minimum(ends, batch.bounds[row_indices + 1]) - starts
    fields = {
        "anchor": anchors,
        "offset": starts - batch.bounds[row_indices],
        "size": sizes,
        "uses": uses,
    }
    has_full_window = sizes >= window
    ranges = pa.StructArray.from_arrays(
        [values[has_full_window] for values in fields.values()], list(fields)
    )
    return to_lists(ranges, np.searchsorted(starts[has_full_window], batch.bounds))


def _segment_ranges(window: int, anchor_size: int) -> Column:
    return make_text_udf(
        partial(_segment_batch, window=window, anchor_size=anchor_size),
        _SEGMENT_RANGES_TYPE,
    )("content")


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode `content` into one row per range in `cuts`. Spark's substring would copy the full content for each."""
    for batch in batches:
        row_indices = batch["cuts"].value_parent_indices().to_numpy()
        ranges = batch["cuts"].flatten()
        offsets = ranges.field("offset").to_numpy()
        source_contents = batch["content"].to_pylist()
        slices = zip(
            row_indices.tolist(), offsets.tolist(), ranges.field("size").to_pylist()
        )
        contents = [
            source_contents[row][offset : offset + size] for row, offset, size in slices
        ]
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in ROW_KEY},
                "start": batch["start"].to_numpy()[row_indices] + offsets,
                "copies": batch["copies"].take(row_indices),
                **{name: ranges.field(name) for name in ("anchor", "uses")},
                "content": pa.array(contents, pa.binary()),
                "digest": pa.array(
                    [hashlib.sha256(content).digest()[:16] for content in contents],
                    pa.binary(),
                ),
            }
        )


def _segments_with_shared_anchors(
    docs: DataFrame, window: int, anchor_size: int
) -> DataFrame:
    eligible_docs = docs.filter(F.octet_length("text") >= window)
    texts = eligible_docs.select(
        *row_key(), F.col("text").cast("binary").alias("content")
    )
    ranges = checkpoint_and_clean_shuffle(
        texts.select(*ROW_KEY, _segment_ranges(window, anchor_size).alias("cuts"))
    ).select(*ROW_KEY, F.inline("cuts"))
    shared_anchors = checkpoint_and_clean_shuffle(
        ranges.groupBy("anchor").agg(F.sum("uses").alias("n_uses")).filter("n_uses > 1")
    )
    candidate_ranges = (
        join_skewed(ranges, shared_anchors, ["anchor"], "n_uses")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("anchor", "offset", "size", "uses")).alias("cuts"))
        .withColumns({"start": F.lit(0), "copies": F.lit(1).cast("long")})
    )
    return checkpoint_and_clean_shuffle(
        texts.join(candidate_ranges, ROW_KEY).mapInArrow(
            _extract_segments, _SEGMENT_SCHEMA
        )
    )


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct segments, each at its first location, and the spans of all duplicated segments."""
    first_location = F.min(F.struct(*ROW_KEY, "start")).alias("place")
    by_content = segments.groupBy("anchor", "digest", "content")
    deduplicated = by_content.agg(
        F.sum("copies").alias("copies"), F.max("uses").alias("uses"), first_location
    )
    deduplicated = checkpoint_and_clean_shuffle(
        deduplicated.select("*", "place.*").drop("place")
    )
    locations = segments.select(
        *ROW_KEY, "start", (F.col("start") + F.length("content")).alias("end"), "digest"
    )
    duplicate_spans = join_skewed(
        locations,
        checkpoint_and_clean_shuffle(
            deduplicated.filter("copies > 1").select("digest", "copies")
        ),
        ["digest"],
        "copies",
    )
    return deduplicated.drop("digest"), duplicate_spans.drop("digest", "copies")


def _build_balanced_segments(
    docs: DataFrame, window: int, max_anchor_bytes: int
) -> tuple[DataFrame, int, DataFrame]:
    """Return the distinct segments that may share a window, their total bytes, and the spans of duplicated segments."""
    initial_size, *longer_sizes = _anchor_sizes(window)
    segments = _segments_with_shared_anchors(docs, window, initial_size)
    balanced, total_bytes, spans = [], 0, []
    while True:
        deduplicated, duplicate_spans = _deduplicate_segments(segments)
        spans.append(duplicate_spans)
        by_anchor = deduplicated.groupBy("anchor").agg(
            F.sum(F.length("content")).alias("load"), F.sum("uses").alias("n")
        )
        anchor_stats = checkpoint_and_clean_shuffle(by_anchor.filter("n > 1"))
        is_skewed = (F.col("load") > max_anchor_bytes) & F.lit(bool(longer_sizes))
        n_skewed, balanced_bytes = anchor_stats.agg(
            F.count_if(is_skewed), F.sum(F.when(~is_skewed, F.col("load")))
        ).first()
        total_bytes += balanced_bytes or 0
        skewed_anchors = broadcast_if_small(
            anchor_stats.filter(is_skewed).select("anchor")
        )
        balanced.append(
            deduplicated.join(skewed_anchors, "anchor", "left_anti").join(
                anchor_stats, "anchor", "left_semi"
            )
        )
        if not n_skewed:
            return union_all(balanced), total_bytes, union_all(spans)
        skewed_segments = deduplicated.join(
            skewed_anchors, "anchor", "left_semi"
        ).withColumn("cuts", _segment_ranges(window, longer_sizes.pop(0)))
        segments = checkpoint_and_clean_shuffle(
            skewed_segments.mapInArrow(_extract_segments, _SEGMENT_SCHEMA)
        )


def _find_shard_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Return the document spans covered by windows that occur at least twice in the shard."""
    contents = shard["content"].to_pylist()
    data = SEPARATOR.join(contents)
    sizes = np.array([len(content) for content in contents])
    segment_offsets = sizes_to_offsets(sizes + len(SEPARATOR))
    n_windows = sizes - window + 1
    occurrences = np.zeros(len(data), np.int8)
    occurrences[concat_ranges(segment_offsets[:-1], n_windows)] = np.repeat(
        np.minimum(shard["copies"].to_numpy(), 2), n_windows
    )

    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    is_group_start = build_permuted_lcp_array(data, suffix_array) < window
    group_offsets = np.append(np.flatnonzero(is_group_start[suffix_array]), len(data))
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = np.repeat(
        row_sums(occurrences[suffix_array], group_offsets) > 1, np.diff(group_offsets)
    )

    boundaries = np.flatnonzero(
        np.diff(is_repeated & (occurrences > 0), prepend=False, append=False)
    )
    starts = boundaries[::2]
    ends = boundaries[1::2] + window - 1
    row_indices = np.searchsorted(segment_offsets, starts, side="right") - 1
    shifts = shard["start"].to_numpy()[row_indices] - segment_offsets[row_indices]
    keys = {name: shard[name].take(row_indices) for name in ROW_KEY}
    return pa.table({**keys, "start": starts + shifts, "end": ends + shifts})


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's (`start`, `end`) intervals, merging adjacent or overlapping ones."""
    intervals = F.collect_set(F.struct("start", "end"))
    boundaries = spans.groupBy(*ROW_KEY).agg(
        F.sort_array(intervals["start"]).alias("starts"),
        F.sort_array(intervals["end"]).alias("ends"),
    )
    starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    return boundaries.select(
        *ROW_KEY, F.arrays_zip(starts, ends).cast(SPANS_TYPE).alias("spans")
    )


def find_repeats(
    docs: DataFrame, min_bytes: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add a `spans` column with the maximal byte ranges covered by repeated substrings of length `min_bytes`.

    Texts are compared as UTF-8 bytes. A match never crosses a document boundary, but its occurrences may
    be in the same document and may overlap. Every occurrence is marked, including the first, so duplicate
    rows are marked in full. Texts that are null, empty or shorter than `min_bytes` have no spans.
    `shard_bytes` affects memory use per task but not the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    segments, total_bytes, duplicate_spans = _build_balanced_segments(
        docs, min_bytes, shard_bytes // ANCHORS_PER_SHARD
    )
    n_shards = max(
        target_partition_count(docs.sparkSession), math.ceil(total_bytes / shard_bytes)
    )
    sharded_segments = segments.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
    )
    shards = repartition_for_compute(sharded_segments, "shard").groupBy("shard")
    shard_spans = shards.applyInArrow(
        lambda shard: _find_shard_repeats(shard, min_bytes),
        f"{_LOCATION_SCHEMA}, end long",
    )
    docs_with_spans = join_on_row_key(
        docs,
        checkpoint_and_clean_shuffle(
            _merge_spans(shard_spans.unionByName(duplicate_spans))
        ),
    )
    return docs_with_spans.withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, text_spans in zip(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist(), spans.to_pylist()
    ):
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        yield [text[start:end] for start, end in zip(starts, ends)]


def remove_spans_from_bytes(text: Column | str, spans: Column | str) -> Column:
    """Remove the byte ranges in `spans` from `text` and concatenate the remaining bytes."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(pieces) for pieces in _split_around_spans(texts, span_lists)],
            pa.binary(),
        )

    return make_arrow_udf(remove_spans, "binary")(text, spans)


def remove_spans_from_text(text: Column | str, spans: Column | str) -> Column:
    """Remove every character of `text` that is fully or partially covered by a byte range in `spans`."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = _split_around_spans(texts, span_lists)
        return pa.array(
            [
                "".join(piece.decode(errors="ignore") for piece in pieces)
                for pieces in rows
            ],
            pa.string(),
        )

    return make_arrow_udf(remove_spans, "string")(text, spans)


def remove_repeats(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, dropping documents left empty or whitespace-only.

    Documents without repeats are returned unchanged, even if their text is null or empty.
    """
    docs_with_spans = find_repeats(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others")),
        min_bytes,
    )
    has_no_repeats = F.size("spans") == 0
    cleaned_docs = docs_with_spans.withColumn(
        "rest", remove_spans_from_text(F.when(~has_no_repeats, F.col("text")), "spans")
    )
    text = F.when(has_no_repeats, F.col("text")).otherwise(F.col("rest"))
    columns = [
        (text if name == "text" else F.col("others")[name]).alias(name)
        for name in docs.columns
    ]
    return cleaned_docs.filter(has_no_repeats | F.col("rest").rlike(r"\S")).select(
        columns
    )
