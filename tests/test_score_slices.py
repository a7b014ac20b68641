import math

import numpy as np
import pytest
from tallycast.operators.classification_quality import (
    areas_under_curves,
    threshold_curves,
)


def test_empty_input_returns_no_groups_and_null_overall_auc(spark):
    scored_df = spark.createDataFrame([], "name string, actual int, score double")
    assert areas_under_curves(scored_df, ["name"]).collect() == []
    assert [tuple(row) for row in areas_under_curves(scored_df, []).collect()] == [
        (None,) * 5
    ]
