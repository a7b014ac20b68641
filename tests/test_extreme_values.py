from tallycast.jobs.table_exploration import extreme_quantities
from tests.support import physical_plan


def test_order_lines_are_deduplicated_after_rank_limit(spark, tmp_path):
    lines = [(1, "a", 9.0)] * 8 + [
        (line_id, "a", float(line_id // 2)) for line_id in range(2, 9)
    ] * 2
    lines += [(9, None, 50.0), (10, "a", float("nan")), (11, "a", None)]
    lines_df = spark.createDataFrame(
        lines, "line_id long, unique_id string, quantity double"
    )
    lines_df.write.parquet(str(tmp_path / "demand_lines.parquet"))
    extremes_df = extreme_quantities(spark, str(tmp_path))
    assert "Aggregate" not in physical_plan(extremes_df).rpartition("5, Partial")[2]
    ranked = extremes_df.orderBy("side", "rank_no").collect()
    assert [row.line_id for row in ranked] == [1, 8, 6, 7, 4, 2, 3, 4, 5, 6]
    assert [row.rank_no for row in ranked] == [1, 2, 3, 4, 5] * 2
