"""Encode a corpus as token IDs without exploding to one row per token or broadcasting the vocabulary.

Documents are packed into *chunks* of about a million tokens. Only a chunk's distinct words are counted
and joined with the vocabulary, so even the most frequent word has one row per chunk. Tokens are
ASCII-lowercased words, identified by their 64-bit hashes, plus an end token after each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.arrays import from_lists, encode_varints, to_lists, decode_varints
from tallycast.llm.frames import limit_arrow_batches, checkpoint_and_clean_shuffle
from tallycast.llm.texts import iter_text_batches
from tallycast.plans.execution import repartition_for_compute
from tallycast.plans.ordering import POSITION, with_position

CHUNK_TOKENS = 1_500_000
END_TOKEN = 0


def _pack_chunk(
    parts: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    docs, lengths, hashes = zip(*parts)
    docs = pa.concat_batches(docs)
    lengths = np.concatenate(lengths)
    tokens, words = pd.factorize(np.concatenate(hashes).view(np.int64))
    is_training = np.repeat(~docs["held_out"].to_numpy(zero_copy_only=False), lengths)
    list_columns = {
        "doc_ids": docs["doc_id"],
        "held_out": docs["held_out"],
        "lengths": lengths,
        "words": words,
        "counts": np.bincount(tokens[is_training], minlength=len(words)),
    }
    row = {
        name: to_lists(values, np.array([0, len(values)]))
        for name, values in list_columns.items()
    }
    return pa.record_batch(
        {**row, "tokens": encode_varints(tokens, np.array([0, len(tokens)]))}
    )


def _pack_chunks(
    batches: Iterator[pa.RecordBatch], chunk_tokens: int
) -> Iterator[pa.RecordBatch]:
    parts, n_tokens = [], 0
    for batch in batches:
        row_offset = 0
        for texts in iter_text_batches(pc.ascii_lower(batch["text"])):
            hashes = np.insert(texts.words.hashes(), texts.words.bounds[1:], END_TOKEN)
            docs = batch.select(["doc_id", "held_out"]).take(
                np.arange(row_offset, row_offset + len(texts))
            )
            parts.append((docs, texts.words.counts + 1, hashes))
            row_offset = row_offset + len(texts)
            n_tokens = n_tokens + len(hashes)
            if n_tokens >= chunk_tokens:
                yield _pack_chunk(parts)
                parts, n_tokens = [], 0
    if parts:
        yield _pack_chunk(parts)


def chunk_documents(
    docs: DataFrame, held_out: Column, chunk_tokens: int = CHUNK_TOKENS
) -> DataFrame:
    """Pack documents into dictionary-encoded chunks whose `tokens` index into the chunk's own `words`.

    `counts` holds each word's frequency, excluding `held_out` documents. The `chunk` IDs depend on the
    partitioning, so materialize the result before reading it more than once.
    """
    limit_arrow_batches(docs.sparkSession)
    schema = (
        f"doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, held_out array<boolean>, "
        "lengths array<long>, words array<long>, counts array<long>, tokens binary"
    )
    input_df = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    chunks = input_df.mapInArrow(
        partial(_pack_chunks, chunk_tokens=chunk_tokens), schema
    )
    return chunks.withColumn("chunk", F.monotonically_increasing_id())


def build_vocabulary(chunks: DataFrame) -> DataFrame:
    """Return each training `word` with its `count` and token ID (`number`), starting at 0 for the most frequent."""
    entries = chunks.select(F.inline(F.arrays_zip("words", "counts"))).filter(
        "counts > 0"
    )
    counts = checkpoint_and_clean_shuffle(
        entries.groupBy(F.col("words").alias("word")).agg(
            F.sum("counts").alias("count")
        )
    )
    return with_position(counts, [], [F.desc("count"), "word"]).select(
        "word", "count", F.col(POSITION).alias("number")
    )


def encode_tokens(
    chunks: DataFrame, vocabulary: DataFrame, unknown_id: int
) -> DataFrame:
    """Map each chunk's `tokens` to global token IDs, using `unknown_id` for out-of-vocabulary words."""

    def remap_tokens(chunk: pa.Table, id_mapping: pa.Table) -> pa.Table:
        tokens, offsets = decode_varints(chunk["tokens"])
        token_ids = np.full(tokens.max() + 1, unknown_id)
        token_ids[id_mapping["position"].to_numpy()] = id_mapping["number"].to_numpy()
        return chunk.set_column(
            chunk.column_names.index("tokens"),
            "tokens",
            encode_varints(token_ids[tokens], offsets),
        )

    words = chunks.select(
        F.col("chunk").alias("asked_by"),
        F.posexplode("words").alias("position", "word"),
    )
    id_mapping = words.join(vocabulary, "word").select("asked_by", "position", "number")
    payloads = chunks.drop("words", "counts")
    cogrouped = (
        repartition_for_compute(payloads, "chunk")
        .groupBy("chunk")
        .cogroup(repartition_for_compute(id_mapping, "asked_by").groupBy("asked_by"))
    )
    return checkpoint_and_clean_shuffle(
        cogrouped.applyInArrow(remap_tokens, payloads.schema)
    )


@dataclass(frozen=True)
class TokenChunk:
    """One decoded row of `encode_tokens` output."""

    row: pa.RecordBatch
    lengths: np.ndarray
    held_out: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read_all(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[TokenChunk]:
        for batch in batches:
            for row in (batch.slice(position, 1) for position in range(len(batch))):
                lengths, held_out = (
                    from_lists(row[name])[0] for name in ("lengths", "held_out")
                )
                yield cls(row, lengths, held_out, decode_varints(row["tokens"])[0])


@dataclass(frozen=True)
class UnigramCounts:
    """Run-length encoded unigram counts, looked up by token ID.

    IDs are ordered by frequency, so only the number of words with each count is stored. N tokens have at
    most sqrt(2N) distinct counts, which is a few million even for 10^13 tokens.
    """

    counts: np.ndarray
    n_words: np.ndarray
    end: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> UnigramCounts:
        end_token_id = F.max(
            F.when(F.col("word") == END_TOKEN, F.col("number")).otherwise(0)
        )
        count_histogram = (
            vocabulary.groupBy("count").agg(F.count("*"), end_token_id).collect()
        )
        counts, n_words, end_token_ids = (
            np.array(sorted(count_histogram, reverse=True), np.int64).reshape(-1, 3).T
        )
        return cls(counts, n_words, int(end_token_ids.max(initial=0)))

    @cached_property
    def size(self) -> int:
        """The vocabulary size, which is also the token ID for out-of-vocabulary words."""
        return int(self.n_words.sum())

    @cached_property
    def total(self) -> int:
        return int(self.counts @ self.n_words)

    def count(self, token_ids: np.ndarray) -> np.ndarray:
        return np.append(self.counts, 0.0)[
            np.searchsorted(np.cumsum(self.n_words), token_ids, side="right")
        ]

    def probability(self, token_ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with additive smoothing of 0.5 per word, including the unknown token."""
        return (self.count(token_ids) + 0.5) / (self.total + 0.5 * (self.size + 1))
