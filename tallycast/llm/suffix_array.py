"""Per-shard suffix arrays (SA-IS; Nong, Zhang and Chan 2009) and longest common prefix (LCP) arrays."""

import numpy as np

from tallycast.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64,
    concat_ranges,
    row_sums,
    run_offsets,
)

EMPTY_SLOT = -1


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. The implicit sentinel sorts before every symbol, so the last suffix is L-type."""
    offsets = run_offsets(text)
    symbols = text[offsets[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), np.diff(offsets))


def _append_to_buckets(
    suffix_array: np.ndarray, heads: np.ndarray, text: np.ndarray, suffixes: np.ndarray
) -> None:
    """Write each suffix to the next free slot in its first symbol's bucket, preserving input order."""
    symbols = text[suffixes]
    bucket_order = symbols.argsort(kind="stable")
    symbols = symbols[bucket_order]
    slots = heads[symbols] + np.arange(len(symbols)) - symbols.searchsorted(symbols)
    suffix_array[slots] = suffixes[bucket_order]
    heads[symbols] = slots + 1


def _induction_pass(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    text: np.ndarray,
    is_target_type: np.ndarray,
) -> None:
    """Scan the array once, inserting each suffix's predecessor if it is flagged in `is_target_type`.

    All entries before the next empty slot are already final, so they can be processed as one block.
    """
    follows_target_type = np.append(False, is_target_type[:-1])
    position, lookahead = 0, 64
    while position < len(suffix_array):
        block = suffix_array[position : position + lookahead]
        min_index = block.argmin()
        if block[min_index] == EMPTY_SLOT:
            block = block[:min_index]
        position = position + len(block)
        lookahead = lookahead // 2 + 2 * len(block)
        _append_to_buckets(
            suffix_array, heads, text, block.compress(follows_target_type[block]) - 1
        )


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    type_counts: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Induce the suffix order from the leftmost S-type (LMS) suffixes: L-type forwards, then S-type backwards."""
    bucket_offsets = sizes_to_offsets(type_counts.sum(axis=1))
    is_l_type_slot = np.repeat(
        np.tile([True, False], len(type_counts)), type_counts.ravel()
    )
    # Suffix 0 has no predecessor, so it is a safe placeholder for slots that the first pass must skip.
    suffix_array = np.where(is_l_type_slot, EMPTY_SLOT, 0)
    _append_to_buckets(
        suffix_array, bucket_offsets[:-1] + type_counts[:, 0], text, lms_positions
    )
    heads = bucket_offsets[:-1].copy()
    _append_to_buckets(suffix_array, heads, text, np.array([len(text) - 1]))
    _induction_pass(suffix_array, heads, text, ~is_s_type)
    reversed_suffix_array = np.where(is_l_type_slot, suffix_array, EMPTY_SLOT)[
        ::-1
    ].copy()
    _induction_pass(
        reversed_suffix_array, len(text) - bucket_offsets[1:], text, is_s_type
    )
    return reversed_suffix_array[::-1]


def _name_lms_substrings(
    text: np.ndarray, starts: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Assign integer names to the LMS substrings in `lms_order`, giving identical substrings the same name."""
    # The last substring includes the sentinel and is unique. Setting its size to 0 prevents any match.
    sizes = np.append(np.diff(starts) + 1, 0)[lms_order]
    starts = starts[lms_order]
    candidates = np.flatnonzero(sizes[1:] == sizes[:-1])
    sizes = sizes[candidates]
    positions = concat_ranges(starts[candidates], sizes)
    mismatches = (
        text[positions]
        != text[
            positions + np.repeat(starts[candidates + 1] - starts[candidates], sizes)
        ]
    )
    is_new_name = np.ones(len(starts), bool)
    is_new_name[candidates + 1] = row_sums(mismatches, sizes_to_offsets(sizes)) > 0
    names = np.empty(len(starts), np.min_scalar_type(is_new_name.sum()))
    names[lms_order] = np.cumsum(is_new_name) - 1
    return names


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix start positions in lexicographic order for an array of small unsigned integers."""
    if len(text) < 2:
        return np.arange(len(text))
    is_s_type = _classify_suffixes(text)
    type_counts = np.bincount(
        2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
    ).reshape(-1, 2)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    if len(lms_positions) > 1:
        substring_order = _induced_sort(text, is_s_type, type_counts, lms_positions)
        substring_order = substring_order.compress(is_lms[substring_order])
        lms_order = np.cumsum(is_lms, dtype=np.int32)[substring_order] - 1
        names = _name_lms_substrings(text, lms_positions, lms_order)
        lms_positions = lms_positions[
            lms_order if names.max() == len(names) - 1 else build_suffix_array(names)
        ]
    return _induced_sort(text, is_s_type, type_counts, lms_positions)


def _common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions, comparing eight bytes at a time."""
    blocks = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active_pairs, offset = np.arange(len(left)), 0
    while len(active_pairs):
        diff_bits = (
            blocks[left[active_pairs] + offset] ^ blocks[right[active_pairs] + offset]
        )
        lengths[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        offset += 8
        active_pairs = active_pairs.compress(
            (diff_bits == 0) & (max_lengths[active_pairs] > offset)
        )
    return np.minimum(lengths, max_lengths)


def build_permuted_lcp_array(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `suffix_array`, indexed by text position.

    Most values equal the previous value minus one (Kärkkäinen, Manzini and Puglisi 2009), so only
    the irreducible ones are computed by comparing bytes.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    text = np.append(np.frombuffer(data, np.uint8), np.int16(-1))
    is_reducible = (predecessors[1:] == predecessors[:-1] + 1) & (
        text[: size - 1] == text[predecessors[:-1]]
    )
    irreducible = np.flatnonzero(~np.append(False, is_reducible)[:size])
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)
