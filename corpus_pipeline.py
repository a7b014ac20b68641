"""Five-stage pipeline from raw documents to a tokenized training mix. Each stage writes a Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.frames import new_shared_path
from tallycast.llm.jaccard import drop_near_duplicates
from tallycast.llm.jobs import (
    SOURCE_WEIGHTS,
    load_tokenizer,
    read_table,
    train_moderation_chain,
)
from tallycast.llm.mixing import MixPlan, assign_cyclic_weights, document_sizes
from tallycast.llm.repeats import remove_repeats
from tallycast.sources.storage import Location

# About 30 words: long enough to skip common phrases, short enough to catch any duplicated paragraph.
MIN_PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents flagged as toxic. No-op without toxic labels."""
    return train_moderation_chain(
        docs, read_table(spark, sf_dir, "labels")
    ).drop_flagged(docs, "toxic")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 0.8 Jaccard similarity on five-word shingles.

    Keeps the first document of each near-duplicate cluster, and all documents with no words.
    """
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages, drop documents left empty, and update `n_chars`."""
    cleaned_docs = remove_repeats(docs, MIN_PASSAGE_BYTES)
    return cleaned_docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, preserving corpus size. Each document appears at most three times."""
    sizes = document_sizes(docs)
    return MixPlan(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS)).mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing its text with `token_ids` and `n_tokens`. Null text yields no tokens."""
    encoded = load_tokenizer(spark).with_token_ids(docs)
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("token_ids", encode_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage is checkpointed under its name in `output_dir` (default: a new shared directory). A table is
    published only once it is complete, so rerunning with the same `output_dir` resumes the pipeline.
    """
    output_root = Location(spark, output_dir or new_shared_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output_root / name).exists():
            (output_root / name).publish_frame(stage(spark, docs, sf_dir))
        docs = (output_root / name).read_frame()
    return docs
