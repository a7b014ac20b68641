import pytest
from pyspark.sql import functions as F

from tallycast.llm import mixing
from tallycast.llm.mixing import MixPlan, assign_cyclic_weights, document_sizes
from tests.llm.corpora import row_counts, split_words
from tests.support import physical_plan, to_pandas

WEIGHT_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def sizes(spark):
    """Return document sizes skewed so that one source has far more documents than histogram buckets."""
    source = F.when(F.col("id") % 1000 == 0, "tiny").when(F.col("id") % 10 < 8, "hot")
    return (
        spark.range(30_000)
        .select("id", source, F.col("id") % 7)
        .toDF("doc_id", "source", "size")
    )


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(
        [("hot", 1.0), ("tiny", 5.0), (None, 1.0)], WEIGHT_SCHEMA
    )


@pytest.fixture(scope="module")
def plan(sizes, weights):
    return MixPlan(sizes, weights, budgets=(0.3, 1.0))


def test_redistributes_excess_budget_from_capped_source(plan, sizes):
    rows = to_pandas(plan.with_copies(sizes).filter("budget = 1")).fillna(
        {"source": "none"}
    )
    source_stats = rows.groupby("source").agg(
        {"size": "sum", "target": "first", "copies": "max"}
    )
    remaining_budget = rows["size"].sum() - 3 * source_stats["size"]["tiny"]
    expected = {
        "tiny": 3 * source_stats["size"]["tiny"],
        "hot": remaining_budget / 2,
        "none": remaining_budget / 2,
    }
    assert source_stats.target.to_dict() == pytest.approx(expected)
    assert source_stats.copies.to_dict() == {"tiny": 3, "hot": 1, "none": 3}


def test_threshold_sampling_matches_sorting_by_random_key(plan, sizes):
    rows = to_pandas(
        plan.with_copies(sizes)
        .filter("size > 0")
        .withColumn("draw", mixing._random_key(plan.seed))
    )
    for _, group in rows.sort_values("draw").groupby(
        ["source", "budget"], dropna=False
    ):
        full_passes, remainder = divmod(
            int(group.target.iloc[0] + 0.5), group["size"].sum()
        )
        midpoints = group["size"].cumsum() - group["size"] / 2
        assert (group.copies == full_passes + (midpoints <= remainder)).all()


def test_smaller_mix_is_subset_of_larger_mix_and_plan_has_no_sort(plan, sizes):
    small_mix, large_mix = (plan.mix(sizes, budget) for budget in (0.3, 1.0))
    assert row_counts(small_mix) < row_counts(large_mix)
    assert "Sort" not in physical_plan(large_mix)


def test_mix_is_unchanged_when_sources_exceed_broadcast_limit(
    plan, sizes, weights, request
):
    expected = row_counts(plan.mix(sizes))
    request.getfixturevalue("with_large_lookups")
    assert row_counts(MixPlan(sizes, weights).mix(sizes)) == expected


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = spark.createDataFrame(
        [("b",), (None,), ("Z",), ("ä",), ("",), ("b",)], "source string"
    )
    assert dict(assign_cyclic_weights(sources, (1, 2, 3)).collect()) == {
        "": 1,
        "Z": 2,
        "b": 3,
        "ä": 1,
        None: 2,
    }


def test_unweighted_or_empty_sources_get_zero_budget(spark):
    rows = [(1, "kept", 10), (2, "unlisted", 90), (3, "blank", 0)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = MixPlan(
        sizes, spark.createDataFrame([("kept", 1.0), ("blank", 1.0)], WEIGHT_SCHEMA)
    )
    assert set(row_counts(plan.with_copies(sizes), "doc_id", "target", "copies")) == {
        (1, 30, 3),
        (2, 0, 0),
        (3, 0, 0),
    }


def test_edge_case_rows_are_sized_and_mixed_unchanged(odd_docs, no_docs):
    sizes = document_sizes(odd_docs)
    assert sorted(row.size for row in sizes.collect()) == sorted(
        len(split_words(row.text)) for row in odd_docs.collect()
    )
    plan = MixPlan(sizes, assign_cyclic_weights(sizes, (1, 2, 3)))
    mix_counts = row_counts(plan.mix(odd_docs))
    assert set(mix_counts) <= set(row_counts(odd_docs))
    assert (
        mix_counts.total()
        == sum(row.copies for row in plan.with_copies(odd_docs).collect())
        > 0
    )
    empty_sizes = document_sizes(no_docs)
    assert (
        MixPlan(empty_sizes, assign_cyclic_weights(empty_sizes, (1,)))
        .mix(no_docs)
        .collect()
        == []
    )
