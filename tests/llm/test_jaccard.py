import random
from collections import Counter
from fractions import Fraction

import pytest

from tallycast.llm import jaccard
from tallycast.llm.components import connected_components
from tallycast.llm.jaccard import drop_near_duplicates, near_duplicates
from tests.llm.corpora import (
    documents,
    lower_ascii,
    edge_case_rows,
    generate_text,
    row_counts,
    with_conflicting_columns,
    apply_random_edits,
    split_words,
)


def brute_force_jaccard_groups(
    rows: list[tuple], n_words: int, threshold: str
) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - n_words + 1, 1 if words else 0))
        shingle_sets.append({tuple(words[start : start + n_words]) for start in starts})

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= Fraction(threshold) * (
            len(left) + len(right) - overlap
        )

    neighbours = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if i != j and is_similar(left, right)
        }
        for i, left in enumerate(shingle_sets)
    ]
    expected = Counter()
    for position, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {position}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - visited
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        expected[
            doc_id, len(shingle_sets[position]), component_id, len(neighbours[position])
        ] += 1
    return expected


def make_near_duplicate_texts() -> list[str]:
    """Generate a large near-threshold cluster, an edit chain, texts of increasing length and texts sharing a prefix."""
    rng = random.Random(0)
    base = generate_text(150, seed=10)
    edit_chain = [generate_text(200, seed=11)]
    passage = generate_text(100, seed=12)
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    return [
        *[apply_random_edits(base, rng.randint(0, 6), seed) for seed in range(120)],
        *edit_chain,
        *[generate_text(size, seed=13) for size in range(1, 60)],
        *[
            f"{passage} {generate_text(rng.randint(5, 40), 100 + seed)}"
            for seed in range(40)
        ],
    ]


@pytest.mark.parametrize(
    ("n_words", "threshold", "tile_sets"),
    [(4, "0.85", 512), (5, "0.8", 7), (1, "0.3", 50)],
)
def test_components_and_edge_counts_match_brute_force(
    spark, n_words, threshold, tile_sets
):
    texts = make_near_duplicate_texts()
    rows = edge_case_rows() + list(
        zip(random.Random(1).sample(range(100, 9_000), len(texts)), texts)
    )
    result_df = near_duplicates(
        with_conflicting_columns(documents(spark, rows)),
        n_words,
        float(threshold),
        tile_sets,
    )
    assert row_counts(result_df) == brute_force_jaccard_groups(rows, n_words, threshold)


def test_splitting_skewed_shingles_and_components_preserves_edges(
    spark, with_large_lookups, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILES_PER_BLOCK", 3)
    rows = list(enumerate(make_near_duplicate_texts()))
    result_df = near_duplicates(
        documents(spark, rows), n_words=5, threshold=0.8, tile_sets=7
    )
    assert row_counts(result_df) == brute_force_jaccard_groups(rows, 5, "0.8")


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    docs = documents(
        spark,
        [(1, " ".join(words)), (2, " ".join(words[:85])), (3, " ".join(words[16:]))],
    )
    assert set(
        row_counts(near_duplicates(docs, 1, 0.85), "doc_id", "component_id")
    ) == {(1, 1), (2, 1), (3, 3)}


def test_deduplication_keeps_one_unchanged_row_per_component(spark, no_docs):
    text = generate_text(200, seed=1)
    rows = [
        (None, text),
        (5, apply_random_edits(text, 1, 1)),
        (4, text),
        (4, text),
        (6, generate_text(200, 2)),
        (7, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs).cache()
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [4, 6, 7, 8]
    assert row_counts(deduplicated_df) < row_counts(docs)
    assert drop_near_duplicates(no_docs).collect() == []


def test_path_and_star_graphs_form_two_components(spark):
    edges = [(node, node + 1) for node in range(40)] + [
        (1_000, leaf) for leaf in range(900, 1_100)
    ]
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "left long, right long")
        ).collect()
    )
    assert (
        sorted(Counter(labels.values()).values()) == [41, 200]
        and labels[0] == labels[40] != labels[900]
    )
