"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document has a deterministic random key (`draw`), a hash of its id. A source reaches its target
with zero or more full passes over its documents, plus one extra copy of those whose key is below a
threshold. The threshold comes from a histogram of word counts by source and key prefix. Only the bucket
containing the target is refined with more bits, until it holds a single document. Because the keys
are fixed, the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.randomness import DEFAULT_SEED, random_long
from tallycast.llm.frames import checkpoint_and_clean_shuffle
from tallycast.llm.texts import make_text_udf
from tallycast.plans.execution import union_all
from tallycast.plans.joins import join_null_safe, join_lookup
from tallycast.plans.ordering import POSITION, with_position

RANDOM_KEY_BITS = 60
BUCKET_BITS = 12


def _random_key(seed: int) -> Column:
    return F.shiftrightunsigned(
        random_long("doc_id", purpose="mix", seed=seed), 64 - RANDOM_KEY_BITS
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return the columns needed for planning: `doc_id`, `source` and `size` (word count, 0 for null text)."""
    word_count_udf = make_text_udf(lambda batch: pa.array(batch.words.counts), "long")
    return checkpoint_and_clean_shuffle(
        docs.select("doc_id", "source", word_count_udf("text").alias("size"))
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign a `weight` to each `source` round-robin, with sources in code point order and nulls last."""
    ranked = with_position(
        docs.select("source").distinct(), [], [F.col("source").asc_nulls_last()]
    )
    weights = F.array(*[F.lit(float(weight)) for weight in weight_cycle])
    return ranked.select(
        "source", weights[F.col(POSITION) % len(weight_cycle)].alias("weight")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate a budget by weight, iteratively redistributing any excess over a source's capacity."""
    capacity = F.col("source_size") * max_repeats
    words_per_weight, n_uncapped = 0.0, None
    while True:
        is_capped = F.col("weight") * words_per_weight > capacity
        totals = sources.agg(
            F.sum(F.col("source_size")).alias("size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)).alias("supplied"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
            F.count_if(~is_capped).alias("n_open"),
        ).first()
        if totals.n_open == n_uncapped or not totals.open_weight:
            target = F.least(
                F.col("weight") * words_per_weight, capacity.cast("double")
            )
            return sources.select(
                "source",
                F.lit(float(budget)).alias("budget"),
                "source_size",
                target.alias("target"),
            )
        words_per_weight = max(
            words_per_weight,
            (budget * totals.size - totals.supplied) / totals.open_weight,
        )
        n_uncapped = totals.n_open


def _compute_sampling_thresholds(
    keyed_sizes: DataFrame, shortfalls: DataFrame
) -> DataFrame:
    """For each source and budget, find the key threshold whose sampled word count is closest to `missing`."""
    preceding_window = (
        Window.partitionBy("source", "budget")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_buckets = checkpoint_and_clean_shuffle(
        shortfalls.withColumn("bucket", F.lit(0).cast("long"))
    )
    for shift in range(RANDOM_KEY_BITS, 0, -BUCKET_BITS):
        candidates = join_lookup(
            keyed_sizes.withColumn("bucket", F.shiftright("draw", shift)),
            boundary_buckets.select("source", "budget", "bucket", "missing"),
            ["source", "bucket"],
        )
        sub_bucket = F.shiftright("draw", shift - BUCKET_BITS).alias("bucket")
        histogram = candidates.groupBy("source", "budget", "missing", sub_bucket).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        remaining = histogram.withColumn(
            "missing",
            F.col("missing") - F.zeroifnull(F.sum("words").over(preceding_window)),
        )
        boundary_buckets = checkpoint_and_clean_shuffle(
            remaining.filter("missing >= 0 AND missing < words")
        )
        if boundary_buckets.filter("lowest < highest").isEmpty():
            break
    include_boundary = (2 * F.col("missing") >= F.col("words")).cast("long")
    return boundary_buckets.select(
        "source", "budget", (F.col("lowest") + include_boundary).alias("threshold")
    )


class MixPlan:
    """Sampling plan that gives the number of copies of each document for several nested budgets."""

    def __init__(
        self,
        sizes: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_repeats: int = 3,
        seed: int = DEFAULT_SEED,
    ):
        """Build a plan from the output of `document_sizes` and one `weight` per `source`.

        Budgets are multiples of the corpus size. Each source is sampled to within half a document of its
        target, with at most `max_repeats` copies of any document. A null source is treated as its own source.
        Sources with no weight or no words are not sampled, and rows with the same id are sampled together.
        """
        self.seed = seed
        source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        weighted = join_null_safe(
            source_sizes, weights.select("source", "weight"), ["source"], "left"
        )
        sources = checkpoint_and_clean_shuffle(
            weighted.withColumn(
                "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
            )
        )
        target_words = F.round("target").cast("long")
        source_size = F.greatest("source_size", F.lit(1))
        targets = union_all(
            _allocate_budget(sources, budget, max_repeats) for budget in set(budgets)
        ).withColumns(
            {
                "passes": F.call_function("div", target_words, source_size),
                "missing": target_words % source_size,
            }
        )
        keyed_sizes = sizes.filter("size > 0").select(
            "source", "size", _random_key(seed).alias("draw")
        )
        thresholds = _compute_sampling_thresholds(
            keyed_sizes,
            targets.filter("missing > 0").select("source", "budget", "missing"),
        )
        self.sources = checkpoint_and_clean_shuffle(
            join_null_safe(targets, thresholds, ["source", "budget"], "left")
        )

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Return one row per document and `budget`, adding the `copies`, `source_size` and `target` columns."""
        plan_cols = ["budget", "source_size", "target"]
        plan = self.sources.select("source", F.struct("*").alias("copies"))
        plan_entry = F.col("copies")
        copies = plan_entry["passes"] + (
            _random_key(self.seed) < F.zeroifnull(plan_entry["threshold"])
        ).cast("long")
        docs_with_plan = join_lookup(docs.drop("copies"), plan, ["source"])
        return docs_with_plan.withColumns(
            {**{name: plan_entry[name] for name in plan_cols}, "copies": copies}
        )

    def mix(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the mix for one of the planned budgets, emitting each row unchanged once per sampled copy."""
        docs_with_copies = self.with_copies(
            docs.select("doc_id", "source", F.struct("*").alias("row"))
        )
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return (
            docs_with_copies.filter(F.col("budget") == budget)
            .select("row", repeats)
            .select("row.*")
        )
