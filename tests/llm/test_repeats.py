import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm.jobs import repeated_passages
from tallycast.llm.repeats import _build_balanced_segments, find_repeats, remove_repeats
from tallycast.llm.suffix_array import build_permuted_lcp_array, build_suffix_array
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    row_counts,
    with_conflicting_columns,
    apply_random_edits,
)

PASSAGE = generate_text(90, seed=20)
CORPUS = edge_case_rows() + [
    *[
        (100 + i, f"{generate_text(i, 30 + i)} {PASSAGE} {generate_text(20, 90 + i)}")
        for i in range(20)
    ],
    *[
        (200 + i, apply_random_edits(generate_text(300, seed=21), i % 5, i))
        for i in range(30)
    ],
    (300, f"{generate_text(80, 22)} between {generate_text(80, 22)}"),
    (301, "x" * 401),
    (302, generate_text(200, 23)[:399]),
    (303, generate_text(200, 23)),
]


def brute_force_repeat_spans(rows: list[tuple], size: int) -> list[tuple]:
    """Return each row's ID, UTF-8 bytes and the byte ranges covered by repeated windows of `size` bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + size]
        for text in texts
        for start in range(len(text) - size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - size + 1):
            if window_counts[text[start : start + size]] > 1:
                repeat_mask[start : start + size] = b"\1" * size
        results.append(
            (
                doc_id,
                text,
                tuple(match.span() for match in re.finditer(b"\1+", repeat_mask)),
            )
        )
    return results


@given(
    st.one_of(st.binary(max_size=200), st.text("ab", max_size=300).map(str.encode)),
    st.integers(1, 4),
)
@settings(deadline=None, database=None)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, n_repeats):
    data = pattern * n_repeats
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    predecessors = dict(zip(suffix_array[1:], suffix_array))
    expected = [
        len(os.path.commonprefix([data[i:], data[predecessors.get(i, len(data)) :]]))
        for i in range(len(data))
    ]
    assert build_permuted_lcp_array(data, suffix_array).tolist() == expected


@pytest.mark.parametrize(
    ("size", "shard_bytes"), [(400, 20_000), (30, 1 << 20), (5, 1 << 20)]
)
def test_repeat_spans_match_brute_force(spark, size, shard_bytes):
    spans_df = find_repeats(
        with_conflicting_columns(documents(spark, CORPUS)), size, shard_bytes
    )
    actual = Counter(
        (row.doc_id, (row.text or "").encode(), tuple(map(tuple, row.spans)))
        for row in spans_df.collect()
    )
    assert actual == Counter(brute_force_repeat_spans(CORPUS, size))


def test_common_phrase_does_not_cause_anchor_skew(spark):
    rows = [
        (
            i,
            f"{generate_text(40, 2 * i)} {PASSAGE[:300]} {generate_text(40, 2 * i + 1)}",
        )
        for i in range(200)
    ]
    segments, _, _ = _build_balanced_segments(
        documents(spark, rows), window=400, max_anchor_bytes=20_000
    )
    bytes_per_anchor = Counter()
    for anchor, content in segments.select("anchor", "content").distinct().collect():
        bytes_per_anchor[anchor] += len(content)
    assert 0 < max(bytes_per_anchor.values()) <= 20_000


def test_report_counts_removed_bytes_and_hashes_remaining_bytes(spark, tiny_dir):
    rows = [
        (row.doc_id, row.text)
        for row in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()
    ]
    expected = Counter()
    for doc_id, text, spans in brute_force_repeat_spans(rows, 400):
        remaining = bytearray(text)
        for start, end in reversed(spans):
            del remaining[start:end]
        expected[
            doc_id,
            len(text),
            len(text) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        ] += 1
    assert row_counts(repeated_passages(spark, tiny_dir)) == expected


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark, no_docs):
    rows = [
        (1, f"one:{PASSAGE}é!"),
        (2, f"two.{PASSAGE}è?"),
        (3, f" {PASSAGE}\n"),
        (4, None),
        (5, ""),
        (None, "new"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    trimmed_df = remove_repeats(docs, 100)
    assert trimmed_df.columns == docs.columns
    assert {row.doc_id: (row.text, row.spans) for row in trimmed_df.collect()} == {
        doc_id: (text, "mine")
        for doc_id, text in [(1, "one:!"), (2, "two.?"), *rows[3:]]
    }
    assert remove_repeats(no_docs, 100).collect() == []
