"""Quality rules applied as a short-circuit cascade.

Each rule is profiled on a sample to measure its cost and which documents it rejects. Rules then run in
descending order of rejections per unit of cost, each only on the documents that passed all earlier rules.
The order affects runtime and the reported rejection reason, but never which documents are kept.
"""

import string
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.randomness import DEFAULT_SEED
from tallycast.llm.arrays import concat_ranges, offsets_to_row_indices, row_sums
from tallycast.llm.texts import WHITE_SPACE, Spans, TextBatch, byte_class, make_text_udf

Measure = Callable[[TextBatch], np.ndarray]

SYMBOLS = byte_class(b"#*$%&|<>")
UPPERCASE_LETTERS = byte_class(string.ascii_uppercase.encode())
NON_LETTERS = byte_class(
    set(range(128)) - set(string.ascii_letters.encode() + WHITE_SPACE)
)
UTF8_CONTINUATIONS = byte_class(range(0x80, 0xC0))
LINE_BYTES = byte_class(b"\n", negated=True)


def count_words(batch: TextBatch) -> np.ndarray:
    return batch.words.counts


def count_word_chars(batch: TextBatch) -> np.ndarray:
    """Count the Unicode code points within words."""
    return row_sums(batch.words.sizes, batch.words.bounds) - batch.count(
        UTF8_CONTINUATIONS
    )


def count_symbols(batch: TextBatch) -> np.ndarray:
    return batch.count(SYMBOLS)


def count_capitals(batch: TextBatch) -> np.ndarray:
    return batch.count(UPPERCASE_LETTERS)


def count_non_letters(batch: TextBatch) -> np.ndarray:
    """Count ASCII digits, punctuation and control characters."""
    return batch.count(NON_LETTERS)


def _non_blank_lines(batch: TextBatch) -> Spans:
    lines = batch.runs(LINE_BYTES)
    has_words = (
        np.diff(
            np.searchsorted(batch.words.starts, lines.starts),
            append=len(batch.words.starts),
        )
        > 0
    )
    starts = lines.starts[has_words]
    return Spans(
        batch.data,
        starts,
        lines.sizes[has_words],
        np.searchsorted(starts, batch.bounds),
    )


def count_lines(batch: TextBatch) -> np.ndarray:
    """Count non-blank lines."""
    return _non_blank_lines(batch).counts


def count_duplicate_lines(batch: TextBatch) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    lines = _non_blank_lines(batch)
    keys = lines.hashes() + offsets_to_row_indices(lines.bounds).view(np.uint64)
    return row_sums(pd.Series(keys).duplicated().to_numpy(), lines.bounds)


def count_repeated_words(batch: TextBatch, width: int = 3) -> np.ndarray:
    """Count words covered by any n-gram of length `width` that occurs more than once in the same text."""
    words = batch.words
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - width + 1, 0))
    keys = words.window_hashes(width) + offsets_to_row_indices(words.bounds).view(
        np.uint64
    )
    duplicate_starts = starts[pd.Series(keys[starts]).duplicated(keep=False).to_numpy()]
    covered = np.zeros(len(keys), bool)
    for offset in range(width):
        covered[duplicate_starts + offset] = True
    return row_sums(covered, words.bounds)


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns a boolean mask of the texts to reject in a batch."""

    name: str
    rejects: Callable[[TextBatch], np.ndarray]


def at_least(name: str, measure: Measure, minimum: int) -> QualityRule:
    return QualityRule(name, lambda batch: measure(batch) < minimum)


def at_most_percent(
    name: str, numerator: Measure, denominator: Measure, max_percent: int
) -> QualityRule:
    return QualityRule(
        name, lambda batch: 100 * numerator(batch) > max_percent * denominator(batch)
    )


MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
STANDARD_RULES = (
    at_least("too_short", count_words, MIN_WORDS),
    at_most_percent(
        "repeated_phrases", count_repeated_words, count_words, MAX_REPEATED_PERCENT
    ),
    at_most_percent("duplicate_lines", count_duplicate_lines, count_lines, 30),
    at_most_percent("symbols", count_symbols, count_words, 10),
    at_most_percent("shouting", count_capitals, count_word_chars, 40),
    at_most_percent("few_letters", count_non_letters, count_word_chars, 30),
    at_most_percent("long_words", count_word_chars, count_words, 1200),
    at_most_percent("short_words", count_words, count_word_chars, 40),
)


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: CPU `seconds` per rule and a `rejections` matrix with a column per rule."""

    rules: Sequence[QualityRule]
    seconds: np.ndarray
    rejections: np.ndarray

    def cascade(self) -> list[QualityRule]:
        """Greedily order rules by rejections per second, counting only documents that pass all earlier rules.

        Rejection counts are smoothed by adding 0.5, so that rules with no rejections run cheapest first.
        """
        remaining = list(range(len(self.rules)))
        ordered_rules = []
        rejections = self.rejections
        while remaining:
            rejections_per_second = (rejections.sum(axis=0) + 0.5) / np.maximum(
                self.seconds, 1e-9
            )
            best_index = max(remaining, key=rejections_per_second.__getitem__)
            remaining.remove(best_index)
            ordered_rules.append(self.rules[best_index])
            rejections = rejections[~rejections[:, best_index]]
        return ordered_rules


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = 2_000
) -> RuleProfile:
    """Measure each rule's CPU time and rejections on about `sample_rows` documents sampled from the whole table."""

    def profile_batch(batch: TextBatch) -> pa.Array:
        seconds, rejections = [], []
        for rule in rules:
            start_time = time.thread_time()
            rejections.append(rule.rejects(TextBatch(batch.texts)))
            seconds.append((time.thread_time() - start_time) / len(batch))
        return pa.array(
            [
                {"rejections": row, "seconds": seconds}
                for row in np.transpose(rejections).tolist()
            ]
        )

    profile_udf = make_text_udf(
        profile_batch, "struct<rejections: array<boolean>, seconds: array<double>>"
    )
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=DEFAULT_SEED
    )
    # Use a single partition so that the sample's batches are as large as those in the full run.
    results = (
        sample.repartition(1)
        .select(profile_udf("text").alias("trial"))
        .select("trial.*")
        .collect()
    )
    seconds = np.array([row.seconds for row in results], float).reshape(-1, len(rules))
    rejections = np.array([row.rejections for row in results], bool).reshape(
        -1, len(rules)
    )
    return RuleProfile(rules, seconds.sum(axis=0), rejections)


def apply_rule_cascade(batch: TextBatch, cascade: Sequence[QualityRule]) -> pa.Array:
    """Return the name of the first rule that rejects each text, or null. Rejected texts skip later rules."""
    reasons = np.full(len(batch), None, object)
    active_indices = np.arange(len(batch))
    for rule in cascade:
        rejected = rule.rejects(batch)
        reasons[active_indices[rejected]] = rule.name
        if rejected.all():
            break
        if rejected.any():
            active_indices = active_indices[~rejected]
            batch = TextBatch(batch.texts.filter(~rejected))
    return pa.array(reasons, pa.string())


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    measures: Mapping[str, Measure] | None = None,
    sample_rows: int = 2_000,
) -> DataFrame:
    """Add a `kept` flag, the `rejected_by` rule name, and a count column for each of the `measures`.

    All documents are evaluated and measured in one pass without a shuffle; the sample only determines rule
    order. If a document fails several rules, `rejected_by` names the one that ran first, which may differ
    between runs. All counts are 0 for null or empty text, so the standard rules reject it as too short.
    """
    measures = dict(measures or {})
    cascade = profile_rules(docs, rules, sample_rows).cascade()

    def evaluate_batch(batch: TextBatch) -> pa.Array:
        counts = [pa.array(measure(batch), pa.int64()) for measure in measures.values()]
        return pa.StructArray.from_arrays(
            [*counts, apply_rule_cascade(batch, cascade)], [*measures, "rejected_by"]
        )

    measure_fields = "".join(f"`{name}`: long, " for name in measures)
    evaluated = docs.withColumn(
        "kept",
        make_text_udf(evaluate_batch, f"struct<{measure_fields}rejected_by: string>")(
            "text"
        ),
    )
    result_cols = {name: F.col("kept")[name] for name in [*measures, "rejected_by"]}
    return evaluated.withColumns(
        {**result_cols, "kept": result_cols["rejected_by"].isNull()}
    )
