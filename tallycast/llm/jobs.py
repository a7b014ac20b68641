"""Jobs that run each corpus operator on a full table in a data directory and return one row per document or page."""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm import quality
from tallycast.llm.arrays import from_lists
from tallycast.llm.bpe import BytePairTokenizer
from tallycast.llm.frames import make_arrow_udf, new_shared_path
from tallycast.llm.html_text import extract_text
from tallycast.llm.jaccard import near_duplicates
from tallycast.llm.language_model import train_and_score
from tallycast.llm.mixing import MixPlan, assign_cyclic_weights, document_sizes
from tallycast.llm.repeats import remove_spans_from_bytes, find_repeats
from tallycast.llm.toxicity import ToxicityChain, train_chain
from tallycast.llm.warc import index_pages, read_archives, write_archives

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_moderation_chain(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """Train a classifier chain on the two categories in `labels`: `spam` (`quality` is 0) and `toxic`."""
    return train_chain(
        docs, labels.withColumn("spam", F.col("quality") == 0), ["spam", "toxic"]
    )


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairTokenizer:
    """Load the corpus tokenizer from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return BytePairTokenizer(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passed the quality rules (`kept`).

    `base_failed` flags documents that fail either the minimum length rule or the repetition rule.
    """
    metrics = {
        "n_words": quality.count_words,
        "word_chars": quality.count_word_chars,
        "n_symbols": quality.count_symbols,
        "n_dup_lines": quality.count_duplicate_lines,
        "n_repeat_words": quality.count_repeated_words,
    }
    evaluated_docs = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), measures=metrics
    )
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > quality.MAX_REPEATED_PERCENT * F.col("n_words")
    base_failed = (F.col("n_words") < quality.MIN_WORDS) | is_repetitive
    return evaluated_docs.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept", "rejected_by"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `taken` from each document for a corpus-sized mix with source weights 1, 2, 3."""
    sizes = document_sizes(read_table(spark, data_dir, "documents"))
    mix_df = MixPlan(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS)).with_copies(
        sizes
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then predict toxic and spam labels and probabilities for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chain = train_moderation_chain(docs, read_table(spark, data_dir, "labels"))
    return chain.score(docs).select(
        "doc_id", "is_toxic", "p_toxic", "is_spam", "p_spam"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, with revisit records for duplicate payloads, then read and index them."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"),
        output_dir or new_shared_path(spark, "archives"),
    )
    return index_pages(read_archives(archives))


def language_model_scores(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 80% of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model_dir = output_dir or new_shared_path(spark, "language-model")
    return train_and_score(
        read_table(spark, data_dir, "documents"), model_dir, held_out
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), n_words=4, threshold=0.85
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and markup."""
    extracted = extract_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicated 400-byte substrings, and hash the remaining bytes."""
    docs_with_spans = find_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return docs_with_spans.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(remove_spans_from_bytes("text", "spans"), 256).alias("kept_sha256"),
    )


def _hash_token_ids(id_lists: pa.Array) -> pa.Array:
    ids, offsets = from_lists(id_lists)
    ids = ids.astype("<u4")
    return pa.array(
        [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(spark, tokenizer_dir)
    return tokenizer.with_token_ids(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        make_arrow_udf(_hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode("token_ids"), 256).alias("decoded_sha256"),
    )
