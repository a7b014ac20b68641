from tallycast.operators import preprocessing
from tallycast.operators.preprocessing import NumericScaler, Preprocessor


def test_low_cardinality_encoding_avoids_intermediate_arrays_and_matches_high_cardinality_path(
    spark, monkeypatch
):
    categories_df = spark.createDataFrame(
        [("kind", "a"), ("kind", "A"), ("kind", "")], ["column_name", "category"]
    )
    preprocessor = Preprocessor(
        {"x": NumericScaler(fill=3.0, mean=1.0, scale=2.0)},
        {"kind": "a"},
        categories_df,
    )
    df = spark.createDataFrame(
        [(None, "A"), (1.0, None), (5.0, "a "), (0.0, "")], "x double, kind string"
    )
    low_cardinality_expr = preprocessor.dense_array()
    assert "array_repeat" not in str(low_cardinality_expr)
    monkeypatch.setattr(preprocessing, "MAX_COMPARED_SLOTS", 2)
    expected = [[1, 0, 1, 0], [0, 0, 0, 1], [2, 0, 0, 0], [-0.5, 1, 0, 0]]
    for encoding_expr in (low_cardinality_expr, preprocessor.dense_array()):
        assert [row[0] for row in df.select(encoding_expr).collect()] == expected
