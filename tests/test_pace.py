from itertools import cycle, islice

import pytest

from tallymark.operators.graph.pace import FrontierMonitor


def steps_before_stalling(frontier_sizes, fits_one_region, user_count=2**50):
    monitor = FrontierMonitor(user_count)
    for step, frontier_size in enumerate(frontier_sizes):
        monitor.record(frontier_size)
        if monitor.has_stalled(fits_one_region):
            return step
    return None


@pytest.mark.parametrize("fits_one_region", [True, False])
def test_frontier_with_exponential_growth_and_decay_never_stalls(fits_one_region):
    growing_sizes = [2**n for n in range(40)]
    assert (
        steps_before_stalling(
            [*growing_sizes, *growing_sizes[-2::-1], 0], fits_one_region
        )
        is None
    )


@pytest.mark.parametrize(("fits_one_region", "steps"), [(True, 2), (False, 24)])
def test_constant_frontier_stalls_at_region_cost_threshold(fits_one_region, steps):
    assert steps_before_stalling([3] * 1000, fits_one_region) == steps


def test_frontier_covering_most_users_does_not_stall():
    assert (
        steps_before_stalling([1000, 920, 940, 900, 700, 80, 5, 0], True, 1000) is None
    )


def test_oscillating_frontier_stalls():
    assert steps_before_stalling(islice(cycle([1, 100]), 1000), False) == 26


def test_slowly_shrinking_frontier_stalls():
    assert steps_before_stalling(range(1000, 0, -1), False) == 24
