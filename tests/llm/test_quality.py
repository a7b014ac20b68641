import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tallycast.llm import quality
from tallycast.llm.jobs import quality_verdicts
from tallycast.llm.quality import (
    QualityRule,
    RuleProfile,
    apply_rule_cascade,
    evaluate_quality,
    profile_rules,
)
from tallycast.llm.texts import TextBatch
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    row_counts,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(covered) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
        failed,
    )


def test_counts_match_reference_implementation(spark, tiny_dir, tmp_path):
    rows = (
        edge_case_rows()
        + spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = quality_verdicts(spark, str(tmp_path))
    expected = Counter((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert row_counts(result_df, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_each_rule_rejects_its_violation_and_clean_text_passes(spark):
    clean_text = generate_text(200, seed=1)
    texts = {
        None: clean_text,
        "too_short": generate_text(49, seed=2),
        "repeated_phrases": " ".join([generate_text(20, seed=3)] * 5),
        "duplicate_lines": "\n".join(
            f"{generate_text(30, seed)}\nmore" for seed in range(8)
        ),
        "symbols": clean_text.replace(" ", "# ", 40),
        "shouting": clean_text.upper(),
        "few_letters": " ".join(map(str, range(1000, 1200))),
        "long_words": " ".join(word * 5 for word in clean_text.split()),
    }
    result_df = evaluate_quality(documents(spark, enumerate(texts.values()))).sort(
        "doc_id"
    )
    assert [(row.rejected_by, row.kept) for row in result_df.collect()] == [
        (name, not name) for name in texts
    ]


def test_cascade_skips_rows_rejected_by_earlier_rules():
    seen = []

    def record_texts(batch: TextBatch) -> np.ndarray:
        seen.extend(batch.texts.to_pylist())
        return np.zeros(len(batch), bool)

    cascade = [
        quality.at_least("short", quality.count_words, 2),
        QualityRule("note", record_texts),
    ]
    reasons = apply_rule_cascade(
        TextBatch(pa.array(["a", "b c", None, "d e f"])), cascade
    )
    assert reasons.to_pylist() == ["short", None, "short", None]
    assert seen == ["b c", "d e f"]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        QualityRule(name, None) for name in ("dear", "cheap", "echo_of_cheap", "rare")
    ]
    rejections = np.array(
        [[1, 1, 1, 0]] * 6 + [[1, 0, 0, 0]] * 3 + [[0, 0, 0, 1]], bool
    )
    cascade = RuleProfile(rules, np.array([5.0, 1.0, 1.1, 1.0]), rejections).cascade()
    assert [rule.name for rule in cascade] == ["cheap", "rare", "dear", "echo_of_cheap"]


def test_profiling_orders_expensive_rule_last(spark):
    def slow_predicate(batch: TextBatch) -> np.ndarray:
        np.sort(np.random.default_rng(0).random(1_000_000))
        return batch.words.counts < 50

    rules = [
        QualityRule("slow", slow_predicate),
        quality.at_least("fast", quality.count_words, 50),
    ]
    docs = documents(spark, [(i, generate_text(i, i)) for i in range(100)])
    assert [rule.name for rule in profile_rules(docs, rules).cascade()] == [
        "fast",
        "slow",
    ]


def test_preserves_other_columns_and_handles_empty_input(odd_docs, no_docs):
    result_df = evaluate_quality(odd_docs)
    assert dict(result_df.dtypes)["kept"] == "boolean"
    assert row_counts(result_df.drop("kept", "rejected_by")) == row_counts(
        odd_docs.drop("kept")
    )
    assert evaluate_quality(no_docs).collect() == []
