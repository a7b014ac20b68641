import math
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallycast.llm.fingerprints import (
    IDF_BAND,
    N_SUBSETS,
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    row_counts,
    apply_random_edits,
)
from tests.support import physical_plan

ORIGINAL = generate_text(400, seed=0)
VARIANTS = {
    "shuffled": ", ".join(sorted(ORIGINAL.upper().split() * 2)) + " neverseenbefore",
    "edited": apply_random_edits(ORIGINAL, 8, seed=1),
    "rewritten": apply_random_edits(ORIGINAL, 100, seed=2),
    "unrelated": generate_text(400, seed=999),
}
TEXTS = [
    ORIGINAL,
    *VARIANTS.values(),
    *(generate_text(150, seed) for seed in range(1, 200)),
]


def extract_terms(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, enumerate(TEXTS))


@pytest.fixture(scope="module")
def lexicon(docs):
    return build_lexicon(docs)


def test_lexicon_contains_terms_within_idf_band(lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in extract_terms(text))
    min_idf, max_idf = IDF_BAND
    expected = {
        term: n
        for term, n in doc_freqs.items()
        if n > 1 and min_idf <= math.log(len(TEXTS) / n) <= max_idf
    }
    assert {row.term: row.n_rows for row in lexicon.collect()} == expected


def test_signatures_match_iff_subset_terms_match(docs, lexicon):
    codes = {row.term: row.code for row in lexicon.collect()}
    subsets = [
        {term for term, code in codes.items() if code >> subset & 1}
        for subset in range(N_SUBSETS)
    ]
    assert subsets[0] == set(codes) and 0 < len(subsets[-1]) < len(codes) / 50
    signatures = {
        row.doc_id: row.fingerprint.split("-")
        for row in fingerprint_documents(docs, lexicon).collect()
    }
    for left, right in combinations(range(12), 2):
        different_terms = extract_terms(TEXTS[left]) ^ extract_terms(TEXTS[right])
        matches = [
            a == b for a, b in zip(signatures[left], signatures[right], strict=True)
        ]
        assert matches == [different_terms.isdisjoint(subset) for subset in subsets]


def test_similarity_decreases_with_more_edits(docs, lexicon):
    fingerprints = fingerprint_documents(docs.filter("doc_id < 5"), lexicon).sort(
        "doc_id"
    )
    scores = [
        row[0]
        for row in fingerprints.select(
            fingerprint_similarity(
                "fingerprint", F.lit(fingerprints.first().fingerprint)
            )
        ).collect()
    ]
    assert 1 == scores[0] == scores[1] > scores[2] > scores[3] > scores[4] == 0


def test_large_lexicon_join_matches_broadcast_without_python_udfs(docs, lexicon):
    joined_df = fingerprint_documents(docs, lexicon, max_broadcast_terms=0)
    assert row_counts(joined_df) == row_counts(fingerprint_documents(docs, lexicon))
    assert not re.search("Python|Arrow|Pandas", physical_plan(joined_df))


def test_texts_without_lexicon_terms_match_only_exact_duplicates(odd_docs, no_docs):
    fingerprints = fingerprint_documents(odd_docs, build_lexicon(no_docs))
    rows = fingerprints.withColumn(
        "own", fingerprint_similarity("fingerprint", "fingerprint")
    ).collect()
    assert len(rows) == len(set(edge_case_rows())) and {
        (row.n_terms, row.own) for row in rows
    } == {(0, 1.0)}
    assert len({row.fingerprint for row in rows}) == len(
        {text or "" for _, text in edge_case_rows()}
    )
    assert fingerprint_documents(no_docs, build_lexicon(odd_docs)).collect() == []
