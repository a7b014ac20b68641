import numpy as np
import pyarrow as pa
import pytest

from tallycast.forecasting import per_series
from tests.support import day


@pytest.mark.parametrize("chunk_size", [1, 2, 3, 10])
def test_series_are_reassembled_across_arrow_batch_boundaries(chunk_size):
    table = pa.table(
        {"y": range(7), "_is_first": [True, False, False, True, True, False, False]}
    )
    series_iter = per_series._split_by_series(iter(table.to_batches(chunk_size)))
    assert [series["y"].to_pylist() for series in series_iter] == [
        [0, 1, 2],
        [3],
        [4, 5, 6],
    ]
