import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallycast.llm.arrays import encode_varints, decode_varints
from tallycast.llm.elias_fano import EliasFano
from tallycast.llm.jobs import language_model_scores
from tallycast.llm.language_model import LanguageModel, ModelSettings, train_and_score
from tallycast.llm.ngram_trie import NgramTrie, build_trie_levels
from tests.llm.corpora import (
    documents,
    lower_ascii,
    edge_case_rows,
    generate_text,
    row_counts,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_pandas

END_TOKEN = None
HIGH_PRECISION_SETTINGS = ModelSettings(
    step=2**-20, shard_tokens=20_000, chunk_tokens=1_000
)
numbers = st.one_of(st.integers(0, 40), st.integers(0, 2**50))


class ReferenceModel:
    """Pure-Python reference for the smoothed trigram model that scores token by token from n-gram counts."""

    def __init__(self, texts: list[str | None]):
        self.counts = Counter(
            ngram[-n:]
            for text in texts
            for ngram in self.trigrams(text)
            for n in (1, 2, 3)
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[word,] for word in self.words)

    @staticmethod
    def trigrams(text: str | None) -> list[tuple]:
        tokens = [END_TOKEN, END_TOKEN, *split_words(lower_ascii(text)), END_TOKEN]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def unigram(self, word: str | None) -> float:
        return (self.counts[word,] + 0.5) / (self.total + 0.5 * (len(self.words) + 1))

    def trigram(self, prev2: str | None, prev1: str | None, word: str | None) -> float:
        counts = self.counts
        prior = (
            HIGH_PRECISION_SETTINGS.bigram_strength
            * (1 + counts[prev1,]) ** HIGH_PRECISION_SETTINGS.prior_growth
        )
        bigram_prob = (counts[prev1, word] + prior * self.unigram(word)) / (
            counts[prev1,] + prior
        )
        if prev1 is END_TOKEN:
            return bigram_prob
        prior = (
            HIGH_PRECISION_SETTINGS.trigram_strength
            * (1 + counts[prev2,] * counts[prev1,] / self.total)
            ** HIGH_PRECISION_SETTINGS.prior_growth
        )
        return (counts[prev2, prev1, word] + prior * bigram_prob) / (
            counts[prev2, prev1] + prior
        )

    def scores(self, text: str | None) -> tuple:
        ngrams = self.trigrams(text)
        n_known = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score = sum(math.log10(self.unigram(ngram[-1])) for ngram in ngrams)
        return (
            len(ngrams),
            n_known,
            self.total,
            base_score,
            sum(math.log10(self.trigram(*ngram)) for ngram in ngrams),
        )


def assert_scores_match(
    scored_df, model: ReferenceModel, texts: list[str | None]
) -> None:
    actual = sorted(
        row_counts(
            scored_df, "n_tokens", "n_known", "train_tokens", "base_score", "score"
        ).elements()
    )
    assert np.allclose(actual, sorted(map(model.scores, texts)), rtol=1e-5, atol=1e-3)


@given(st.lists(numbers, min_size=1, max_size=300), st.lists(numbers, max_size=50))
@settings(deadline=None, database=None)
def test_elias_fano_indexing_and_search_match_sorted_array(values, targets):
    values = np.sort(values)
    targets = np.concatenate([np.array(targets, np.int64), values, values + 1])
    sequence = EliasFano(EliasFano.encode(values))
    positions, is_equal = sequence.successor(targets)
    assert (sequence[np.arange(len(sequence))] == values).all()
    assert (positions == np.searchsorted(values, targets)).all() and (
        is_equal == np.isin(targets, values)
    ).all()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2 * 256, 100_000))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 8 + 2.1


@given(st.lists(st.lists(numbers, max_size=9), max_size=9))
@settings(deadline=None, database=None)
def test_varints_round_trip(rows):
    values = np.array(sum(rows, []), np.int64)
    offsets = np.cumsum([0, *map(len, rows)])
    np.testing.assert_equal(
        decode_varints(encode_varints(values, offsets)), (values, offsets)
    )


@pytest.mark.parametrize("n_paths", [0, 1, 400])
def test_trie_finds_longest_prefix_match(n_paths):
    rng = np.random.default_rng(n_paths)
    stored_paths = rng.integers(0, 14, (3, n_paths)) ** 2
    query_paths = rng.integers(0, 16, (3, 2_000)) ** 2
    levels = list(build_trie_levels(stored_paths))
    values = [rng.integers(-900, 50, len(nodes.words)) for nodes in levels]
    prefix_values = {(): 0} | {
        tuple(stored_paths[: depth + 1, path]): values[depth][nodes.of_paths[path]]
        for depth, nodes in enumerate(levels)
        for path in range(n_paths)
    }
    prefixes = [
        max(prefix_values.keys() & {tuple(path[:size]) for size in range(4)}, key=len)
        for path in query_paths.T
    ]
    depths, matched_values = NgramTrie(
        NgramTrie.encode(levels, values)
    ).longest_matches(query_paths)
    assert list(zip(depths, matched_values)) == [
        (len(prefix), prefix_values[prefix]) for prefix in prefixes
    ]


def test_smoothed_probabilities_sum_to_one_for_each_context():
    model = ReferenceModel(["a b a b c", "b a", "", "c c c a b"])
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, "a"),
        ("a", "b"),
        ("c", "b"),
        ("new", "a"),
        ("a", "new"),
    ]:
        assert sum(
            model.trigram(*context, word) for word in [*model.words, "new"]
        ) == pytest.approx(1)


def test_scores_match_reference_model_before_and_after_reload(spark, tmp_path):
    rows = edge_case_rows() + [
        (100 + i, f"{generate_text(40, i % 25)} {'of the ' * 60}") for i in range(60)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id is None or doc_id % 4 != 0]
    )
    scored_df = train_and_score(
        docs, str(tmp_path), F.col("doc_id") % 4 == 0, HIGH_PRECISION_SETTINGS
    )
    assert_scores_match(scored_df, model, [text for _, text in rows])
    unseen_texts = ["of the OF THE again and", "wholly unknown words", None]
    assert_scores_match(
        LanguageModel(spark, str(tmp_path)).score(
            documents(spark, enumerate(unseen_texts))
        ),
        model,
        unseen_texts,
    )


def test_scores_are_independent_of_shard_size(spark, tmp_path):
    docs = documents(spark, [(i, generate_text(100, i % 30)) for i in range(40)])
    large_shard_df, small_shard_df = (
        train_and_score(
            docs,
            f"{tmp_path}/{size}",
            F.col("doc_id") > 20,
            replace(HIGH_PRECISION_SETTINGS, step=1 / 64, shard_tokens=size),
        )
        for size in (1_000_000, 50)
    )
    assert row_counts(large_shard_df, "doc_id", "score") == row_counts(
        small_shard_df, "doc_id", "score"
    )


def test_trigrams_outperform_unigrams_on_held_out_documents(spark, small_dir):
    held_out = to_pandas(language_model_scores(spark, small_dir).filter("held_out"))
    assert (
        held_out.score.sum() > 0.95 * held_out.base_score.sum()
        and (held_out.score < 0).all()
    )


def test_scores_are_zero_without_training_data(spark, no_docs, tmp_path):
    scored_df = train_and_score(
        documents(spark, [(1, "some words"), (2, None)]), f"{tmp_path}/a", F.lit(True)
    )
    assert set(row_counts(scored_df)) == {
        (1, True, 3, 0, 0, 0.0, 0.0),
        (2, True, 1, 0, 0, 0.0, 0.0),
    }
    assert train_and_score(no_docs, f"{tmp_path}/b", F.lit(False)).collect() == []
    with pytest.raises(FileExistsError):
        train_and_score(no_docs, f"{tmp_path}/a", F.lit(False))
