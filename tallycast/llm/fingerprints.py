"""I-Match fingerprints with randomised lexicons, using only built-in Spark functions.

The lexicon holds the terms whose inverse document frequency (IDF) lies within a band: more common terms
carry little information, and rarer ones are mostly typos and serial numbers. A signature is the hash of a
document's sorted lexicon terms. Changing one term changes the hash, so extra signatures are computed over
progressively smaller random subsets of the lexicon. Large subsets tolerate small edits without matching
by chance, while small subsets still match after large edits.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.randomness import DEFAULT_SEED, random_fraction
from tallycast.llm.frames import checkpoint_and_clean_shuffle
from tallycast.plans.joins import join_skewed_lookup

N_SUBSETS = 32
SUBSET_SHRINKAGE = 0.85
# Covers document frequencies from 1 in 20 to 1 in 1,000.
IDF_BAND = (math.log(20), math.log(1_000))
MAX_BROADCAST_TERMS = 1_000_000


def distinct_terms(text: Column | str) -> Column:
    """Return the distinct lowercased alphanumeric terms in the text."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    )


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the terms that occur in at least two documents and have an IDF within `idf_band`.

    IDF is ln(document count / `n_rows`), where `n_rows` is the term's document frequency. A term's `code`
    is a hash whose lowest `N_SUBSETS` bits are a subset membership bitmask; subset 0 is the whole lexicon.
    The lexicon size is bounded regardless of corpus size: at most e^(upper IDF bound) times the mean
    number of terms per document.
    """
    doc_freqs = (
        docs.select(F.explode(distinct_terms("text")).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    code = F.shiftleft(F.xxhash64("term"), N_SUBSETS)
    for subset in range(N_SUBSETS):
        is_member = (
            random_fraction("term", purpose=f"lexicon {subset}", seed=seed)
            < SUBSET_SHRINKAGE**subset
        )
        code = code.bitwiseOR(F.shiftleft(is_member.cast("long"), subset))
    lexicon = doc_freqs.filter((F.col("count") > 1) & idf.between(*idf_band))
    return checkpoint_and_clean_shuffle(
        lexicon.select("term", F.col("count").alias("n_rows"), code.alias("code"))
    )


def _join_term_codes(
    terms: DataFrame, lexicon: DataFrame, max_broadcast_terms: int
) -> DataFrame:
    codes = lexicon.select(F.xxhash64("term").alias("term"), "code", "n_rows")
    if lexicon.count() <= max_broadcast_terms:
        return terms.join(F.broadcast(codes.drop("n_rows")), "term", "left")
    return join_skewed_lookup(terms, codes, ["term"], "code", row_key="id_0")


def _signature(codes: Column, subset: int) -> Column:
    """Return the hex hash of a subset's sorted term codes, or an empty string if there are none."""
    subset_codes = F.filter(codes, lambda code: code.bitwiseAND(1 << subset) != 0)
    empty_hash = F.hex(F.xxhash64(F.array().cast("array<long>")))
    return F.replace(F.hex(F.xxhash64(subset_codes)), empty_hash, F.lit(""))


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    id_columns: Sequence[str] = ("doc_id",),
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return the `id_columns`, lexicon term count (`n_terms`) and `fingerprint` of each document.

    A fingerprint is the subset signatures joined by "-". Text with no lexicon terms, including null or
    empty text, falls back to its own hash and so matches only exact duplicates. Rows with the same ids
    and text are deduplicated. Input that is already partitioned by id is not reshuffled.
    """
    text = F.coalesce("text", F.lit(""))
    id_aliases = {f"id_{index}": name for index, name in enumerate(id_columns)}
    terms = docs.select(
        *[F.col(name).alias(alias) for alias, name in id_aliases.items()],
        F.xxhash64(text).alias("text_hash"),
        distinct_terms(text).alias("terms"),
    ).select(
        *id_aliases, "text_hash", F.posexplode_outer("terms").alias("position", "term")
    )
    term_codes = _join_term_codes(
        terms.withColumn("term", F.xxhash64("term")), lexicon, max_broadcast_terms
    )
    # Always keep each document's first row, so documents with no lexicon terms are not dropped.
    grouped = term_codes.filter(
        "code IS NOT NULL OR coalesce(position, 0) = 0"
    ).groupBy("text_hash", *id_aliases)
    signatures = F.concat_ws(
        "-", *[_signature(F.col("codes"), subset) for subset in range(N_SUBSETS)]
    )
    fallback_fingerprint = F.concat(F.hex("text_hash"), F.lit("-" * (N_SUBSETS - 1)))
    return grouped.agg(F.sort_array(F.collect_set("code")).alias("codes")).select(
        *[F.col(alias).alias(name) for alias, name in id_aliases.items()],
        F.size("codes").cast("long").alias("n_terms"),
        F.when(F.size("codes") > 0, signatures)
        .otherwise(fallback_fingerprint)
        .alias("fingerprint"),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring subsets that are empty in both fingerprints."""
    matches = F.zip_with(
        F.split(left, "-"),
        F.split(right, "-"),
        lambda x, y: F.when((x != "") | (y != ""), x == y),
    )
    comparisons = F.array_compact(matches)
    return F.size(F.array_remove(comparisons, False)) / F.size(comparisons)
