import numpy as np
from tallycast.plans import execution


def test_thread_count_is_bounded_for_any_number_of_actions():
    assert [execution.threads_for(n) for n in (0, 8, 9, 16, 20)] == [8, 8, 9, 8, 10]
    assert max(map(execution.threads_for, range(1_000))) == 12
