"""Train and score with a corpus-wide trigram model stored in sharded, memory-mapped Elias-Fano tries.

The model is unpruned, so it grows with the corpus and is never broadcast. Instead, trigrams are
hash-partitioned by their last two words, so scoring a token takes one lookup in one shard.

The model uses hierarchical Dirichlet smoothing (MacKay and Peto 1995). For a context h, where h' is h
without its oldest word:

    P(w | h) = (count(h w) + prior(h) * P(w | h')) / (count(h) + prior(h))

`prior(h)` needs only unigram counts, which are available to every task. The count of a two-word context
is stored in the previous token's shard, so that denominator is applied there, one token early (Heafield,
Koehn and Lavie 2012). The document's total score is unchanged, and training shuffles trigrams only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    encode_varints,
    row_sums,
    run_offsets,
    mix64,
    decode_varints,
)
from tallycast.llm.files import create_file, open_file
from tallycast.llm.frames import scratch_table, checkpoint_and_clean_shuffle
from tallycast.llm.ngram_trie import NgramTrie, build_trie_levels
from tallycast.llm.vocabulary import (
    CHUNK_TOKENS,
    TokenChunk,
    UnigramCounts,
    chunk_documents,
    build_vocabulary,
    encode_tokens,
)
from tallycast.plans.execution import repartition_for_compute, target_partition_count
from tallycast.sources.storage import Location

# Trigram columns from newest word to oldest, matching the order of the trie levels.
TRIGRAM_COLUMNS = ("word", "previous", "oldest")
# To limit skew, a query block over this multiple of the average size is salted into its own group.
HOT_BLOCK_FACTOR = 4
MIN_HOT_BLOCK = 1_000


@dataclass(frozen=True)
class ModelSettings:
    """Smoothing, quantisation and partition size settings.

    `prior(h)` is the strength for its n-gram order times (1 + expected count of h) ** `prior_growth`, so
    it grows like the number of distinct words that follow h. Log10 probabilities are quantised to
    multiples of `step`. Shard and chunk sizes affect task memory usage but not scores.
    """

    bigram_strength: float = 8.0
    trigram_strength: float = 8.0
    prior_growth: float = 0.75
    step: float = 1 / 64
    shard_tokens: int = 750_000
    chunk_tokens: int = CHUNK_TOKENS


def _sum_trigram_counts(
    trigrams: list[np.ndarray], counts: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Group trigrams by hash and sum their counts."""
    hashes = np.zeros(len(counts), np.uint64)
    for words in trigrams:
        hashes = mix64(hashes + words.view(np.uint64) + GOLDEN_RATIO)
    group_ids, unique_hashes = pd.factorize(hashes)
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    return [words[unique_indices] for words in trigrams], np.bincount(
        group_ids, counts
    ).astype(np.int64)


def _rebatch_by_bytes(
    blocks: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Buffer batches and flush at `target_bytes`, to avoid loading a shard's entire input into memory."""
    buffered = []
    for batch in blocks:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= target_bytes:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


@dataclass(frozen=True)
class _ShardProcessor:
    """Builds and queries tries on executors. Trigrams are shuffled in *blocks*: one row per chunk and shard."""

    folder: str
    n_shards: int
    unigrams: UnigramCounts
    settings: ModelSettings

    def _file(self, shard: int) -> str:
        return f"{self.folder}/tries/{shard}.trie"

    def _paths(self, chunk: TokenChunk) -> list[np.ndarray]:
        """Return the trigram ending at each token, left-padding each document with end-of-text tokens."""
        trigrams = [chunk.tokens]
        doc_starts = sizes_to_offsets(chunk.lengths)[:-1]
        while len(trigrams) < len(TRIGRAM_COLUMNS):
            trigrams.append(np.roll(trigrams[-1], 1))
            trigrams[-1][doc_starts] = self.unigrams.end
        return trigrams

    def _deal(
        self, trigrams: list[np.ndarray]
    ) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
        """Partition trigrams by shard. Return the block columns, trigram sort order and block offsets."""
        word, previous, _ = (words.view(np.uint64) for words in trigrams)
        shards = (mix64(word * GOLDEN_RATIO + previous) % self.n_shards).astype(
            np.min_scalar_type(self.n_shards)
        )
        order = shards.argsort(kind="stable")
        offsets = run_offsets(shards[order])
        columns = {
            name: encode_varints(words[order], offsets)
            for name, words in zip(TRIGRAM_COLUMNS, trigrams)
        }
        return (
            {"shard": pa.array(shards[order[offsets[:-1]]], pa.int64()), **columns},
            order,
            offsets,
        )

    def training_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in TokenChunk.read_all(batches):
            is_train = np.repeat(~chunk.held_out, chunk.lengths)
            trigrams, counts = _sum_trigram_counts(
                [words[is_train] for words in self._paths(chunk)],
                np.ones(is_train.sum()),
            )
            columns, order, offsets = self._deal(trigrams)
            yield pa.record_batch(
                {**columns, "counts": encode_varints(counts[order], offsets)}
            )

    def _bigram_prior(self, previous_count: np.ndarray) -> np.ndarray:
        return (
            self.settings.bigram_strength
            * (1 + previous_count) ** self.settings.prior_growth
        )

    def _trigram_prior(
        self, first_count: np.ndarray, second_count: np.ndarray
    ) -> np.ndarray:
        expected_count = first_count * second_count / max(self.unigrams.total, 1)
        return (
            self.settings.trigram_strength
            * (1 + expected_count) ** self.settings.prior_growth
        )

    def _quantise(self, probabilities: np.ndarray) -> np.ndarray:
        return np.rint(np.log10(probabilities) / self.settings.step).astype(np.int64)

    def _encode_trie(self, paths: list[np.ndarray], counts: np.ndarray) -> bytes:
        unigrams, bigrams, trigrams = levels = list(build_trie_levels(paths))
        bigram_counts, trigram_counts = (
            np.bincount(nodes.of_paths, counts) for nodes in (bigrams, trigrams)
        )
        unigram_prob = self.unigrams.probability(unigrams.words)
        word_count = self.unigrams.count(unigrams.words)[bigrams.parents]
        previous_count = self.unigrams.count(bigrams.words)

        prior = self._bigram_prior(previous_count)
        bigram_prob = (bigram_counts + prior * unigram_prob[bigrams.parents]) / (
            previous_count + prior
        )
        # A bigram is the next token's context, unless it ends the document.
        prior = self._trigram_prior(previous_count, word_count)
        next_backoff = np.where(
            unigrams.words[bigrams.parents] == self.unigrams.end,
            1.0,
            prior / (bigram_counts + prior),
        )
        # The first token of a document has no two-word context.
        prior = self._trigram_prior(
            self.unigrams.count(trigrams.words), previous_count[trigrams.parents]
        )
        scaled_counts = np.where(
            bigrams.words[trigrams.parents] == self.unigrams.end,
            0.0,
            trigram_counts / prior,
        )
        trigram_value = (scaled_counts + bigram_prob[trigrams.parents]) * next_backoff[
            trigrams.parents
        ]
        values = [unigram_prob, bigram_prob * next_backoff, trigram_value]
        return NgramTrie.encode(levels, [self._quantise(value) for value in values])

    def build(
        self, shard: int, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        *trigrams, counts = np.empty((len(TRIGRAM_COLUMNS) + 1, 0), np.int64)
        for batch_index, table in enumerate(
            _rebatch_by_bytes(blocks, 8 * self.settings.shard_tokens)
        ):
            trigrams = [
                np.append(words, decode_varints(table[name])[0])
                for name, words in zip(TRIGRAM_COLUMNS, trigrams)
            ]
            counts = np.append(counts, decode_varints(table["counts"])[0])
            if batch_index:
                trigrams, counts = _sum_trigram_counts(trigrams, counts)
        with create_file(self._file(shard)) as file:
            n_bytes = file.write(self._encode_trie(trigrams, counts))
        yield pa.record_batch({"n_bytes": [n_bytes]})

    def query_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield query blocks with each document's index in the chunk (`rows`) and lookup count (`queries`)."""
        for chunk in TokenChunk.read_all(batches):
            columns, order, offsets = self._deal(self._paths(chunk))
            rows = np.repeat(np.arange(len(chunk.lengths)), chunk.lengths)[order]
            doc_offsets = run_offsets(
                rows
                + len(chunk.lengths)
                * np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            )
            block_offsets = np.searchsorted(doc_offsets, offsets)
            chunk_id = chunk.row["chunk"][0].as_py()
            is_hot = np.diff(offsets) > max(
                MIN_HOT_BLOCK, HOT_BLOCK_FACTOR * len(rows) / self.n_shards
            )
            yield pa.record_batch(
                {
                    **columns,
                    "salt": np.where(is_hot, chunk_id, -1),
                    "chunk": np.full(len(is_hot), chunk_id),
                    "rows": encode_varints(rows[doc_offsets[:-1]], block_offsets),
                    "queries": encode_varints(np.diff(doc_offsets), block_offsets),
                }
            )

    def _token_scores(self, trie: NgramTrie, trigrams: list[np.ndarray]) -> np.ndarray:
        depths, scores = trie.longest_matches(trigrams)
        unigram_misses = np.flatnonzero(depths < 1)
        bigram_misses = np.flatnonzero(depths < 2)
        scores[unigram_misses] = self._quantise(
            self.unigrams.probability(trigrams[0][unigram_misses])
        )
        previous_count = self.unigrams.count(trigrams[1][bigram_misses])
        prior = self._bigram_prior(previous_count)
        scores[bigram_misses] += self._quantise(prior / (previous_count + prior))
        return scores

    def answer(
        self, shard: int, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each block's per-document `sums` of quantised scores, with the sign in the lowest bit."""
        with open_file(self._file(shard)) as file:
            trie = NgramTrie(file.read_buffer())
            for table in _rebatch_by_bytes(blocks, 4 * self.settings.shard_tokens):
                scores = self._token_scores(
                    trie, [decode_varints(table[name])[0] for name in TRIGRAM_COLUMNS]
                )
                n_queries, block_offsets = decode_varints(table["queries"])
                sums = row_sums(scores, sizes_to_offsets(n_queries))
                encoded_sums = encode_varints(
                    2 * np.abs(sums) + (sums < 0), block_offsets
                )
                yield from table.select(["chunk", "rows"]).append_column(
                    "sums", encoded_sums
                ).to_batches()

    def add_up(self, partial_scores: pa.Table) -> pa.Table:
        rows, sums = (
            decode_varints(partial_scores[name])[0] for name in ("rows", "sums")
        )
        scores = (
            np.bincount(rows, np.where(sums & 1, -(sums >> 1), sums >> 1))
            * self.settings.step
        )
        chunk_ids = pa.repeat(partial_scores["chunk"][0], len(scores))
        return pa.table(
            {"chunk": chunk_ids, "row": np.arange(len(scores)), "score": scores}
        )

    def unigram_scores(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in TokenChunk.read_all(batches):
            offsets = sizes_to_offsets(chunk.lengths)
            yield pa.record_batch(
                {
                    "chunk": pa.repeat(chunk.row["chunk"][0], len(chunk.lengths)),
                    "row": np.arange(len(chunk.lengths)),
                    "doc_id": chunk.row["doc_ids"].flatten(),
                    "held_out": chunk.held_out,
                    "n_tokens": chunk.lengths,
                    "n_known": row_sums(chunk.tokens < self.unigrams.size, offsets),
                    "base_score": np.add.reduceat(
                        np.log10(self.unigrams.probability(chunk.tokens)), offsets[:-1]
                    ),
                }
            )


_BLOCK_SCHEMA = "shard long, " + ", ".join(f"{name} binary" for name in TRIGRAM_COLUMNS)


class LanguageModel:
    """A saved model, loaded from a folder containing the `vocabulary` table, `tries` and `model.json`."""

    def __init__(self, spark: SparkSession, folder: str):
        model_dir = Location(spark, folder)
        metadata = (model_dir / "model.json").read_json()
        self.trie_bytes: int = metadata["trie_bytes"]
        self._vocabulary = (model_dir / "vocabulary").read_frame()
        settings = ModelSettings(**metadata["settings"])
        self._shards = _ShardProcessor(
            folder, metadata["n_shards"], UnigramCounts.of(self._vocabulary), settings
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents not seen in training. The output schema matches `train_and_score`."""
        with scratch_table(
            chunk_documents(docs, F.lit(True), self._shards.settings.chunk_tokens)
        ) as chunks:
            encoded_chunks = encode_tokens(
                chunks, self._vocabulary, self._shards.unigrams.size
            )
        return _score_documents(encoded_chunks, self._shards)


def _map_shards(
    blocks: DataFrame, shard_fn: Callable, schema: str, salt_cols: Sequence[str] = ()
) -> DataFrame:
    """Group blocks by shard and any salt columns, and stream each group through `shard_fn`."""

    def apply(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from shard_fn(key[0].as_py(), batches)

    return (
        repartition_for_compute(blocks, "shard", *salt_cols)
        .groupBy("shard", *salt_cols)
        .applyInArrow(apply, schema)
    )


def _score_documents(
    encoded_chunks: DataFrame, processor: _ShardProcessor
) -> DataFrame:
    schema = f"{_BLOCK_SCHEMA}, salt long, chunk long, rows binary, queries binary"
    queries = encoded_chunks.mapInArrow(processor.query_blocks, schema)
    partial_scores = _map_shards(
        queries, processor.answer, "chunk long, rows binary, sums binary", ["salt"]
    ).groupBy("chunk")
    scores = partial_scores.applyInArrow(
        lambda table: processor.add_up(table), "chunk long, row long, score double"
    )
    id_type = encoded_chunks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"chunk long, row long, doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double"
    scored = encoded_chunks.mapInArrow(processor.unigram_scores, schema).join(
        scores, ["chunk", "row"]
    )
    train_tokens = F.lit(processor.unigrams.total).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _build_tries(encoded_chunks: DataFrame, processor: _ShardProcessor) -> int:
    """Write a trie for every shard, including empty shards, and return the total size in bytes."""
    blocks = encoded_chunks.mapInArrow(
        processor.training_blocks, f"{_BLOCK_SCHEMA}, counts binary"
    )
    all_shards = encoded_chunks.sparkSession.range(processor.n_shards).toDF("shard")
    trie_sizes = _map_shards(
        blocks.unionByName(all_shards, allowMissingColumns=True),
        processor.build,
        "n_bytes long",
    )
    return checkpoint_and_clean_shuffle(trie_sizes).agg(F.sum("n_bytes")).first()[0]


def train_and_score(
    docs: DataFrame,
    folder: str,
    held_out: Column,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train on documents that are not `held_out`, save the model to a new shared folder, and score all documents.

    The output has `doc_id`, `held_out` (null is treated as false), `n_tokens`, `n_known` (in-vocabulary
    tokens), `train_tokens` (total training tokens), and the log10 probability under the unigram model
    (`base_score`) and the trigram model (`score`). A null or empty text has only the end-of-text token.
    With no training data, every token is unknown and all scores are 0. Load the model with `LanguageModel`.
    """
    model_dir = Location(docs.sparkSession, folder)
    if model_dir.children():
        raise FileExistsError(f"{folder} is not empty.")
    with scratch_table(
        chunk_documents(docs, held_out, settings.chunk_tokens)
    ) as chunks:
        vocabulary = (model_dir / "vocabulary").write_frame(
            checkpoint_and_clean_shuffle(build_vocabulary(chunks))
        )
        unigrams = UnigramCounts.of(vocabulary)
        encoded_chunks = encode_tokens(chunks, vocabulary, unigrams.size)
    n_shards = max(
        target_partition_count(docs.sparkSession),
        math.ceil(unigrams.total / settings.shard_tokens),
    )
    processor = _ShardProcessor(folder, n_shards, unigrams, settings)
    metadata = {
        "n_shards": n_shards,
        "trie_bytes": _build_tries(encoded_chunks, processor),
        "settings": asdict(settings),
    }
    (model_dir / "model.json").write_json(metadata)
    return _score_documents(encoded_chunks, processor)
