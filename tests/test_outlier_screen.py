"""Outlier screening gives the same results for normal-sized and hot-key months."""

import random
from datetime import date
from statistics import median

import pytest

from tallymark.operators import extremes
from tallymark.settings import HOT_KEY_ROWS
from tests.support import assert_same_rows, configured, rows


@pytest.mark.parametrize("largest_month", [50, 1000])
def test_only_large_months_use_distributed_ranking(
    spark, snapshot_sizes, largest_month
):
    rng, readings, expected = random.Random(2), [], []
    for station, count in enumerate([60, *range(10, 40)]):
        values = [rng.gauss(50, 5) for _ in range(count - 1)] + [500.0]
        median_value = median(values)
        mad = median(abs(value - median_value) for value in values)
        for value in values:
            readings.append((str(station), "name", date(2000, 1, 1), value))
            score = 0.6745 * (value - median_value) / mad
            expected.append((*readings[-1], median_value, mad, score, abs(score) > 3.5))
    schema = "station string, station_name string, obs_date date, tavg double"
    with configured(spark, {HOT_KEY_ROWS.key: largest_month}):
        assert_same_rows(
            rows(extremes.screen(spark.createDataFrame(readings, schema))), expected
        )
    assert sum(snapshot_sizes) < 1.5 * len(readings)
