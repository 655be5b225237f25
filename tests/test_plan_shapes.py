"""Properties of the physical plans that the jobs rely on at scale."""

import pytest

from tallymark.operators import rentals as rental_operators
from tallymark.operators import trends
from tallymark.plans import (
    climate,
    corpus,
    follows,
    inputs,
    keys,
    planets,
    rentals,
    sketches,
)
from tests.support import configured, get_executed_plan


@pytest.mark.parametrize(
    "job",
    [
        corpus.top_words,
        corpus.top_words_per_dataset,
        corpus.approx_distinct_words,
        sketches.hll_registers,
        keys.hash_seed_comparison,
        planets.constellation_rollup,
        follows.mutual_follows,
        climate.seasonal_trend_model,
        climate.station_coverage,
        climate.station_warm_spells,
        climate.robust_trend_slopes,
        climate.yearly_temperature_anomaly,
    ],
)
def test_job_scans_once_without_python_udfs_or_cross_joins(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_multi_metric_reports_scan_once(spark, sample_dir):
    reports = [
        rental_operators.build_report(
            inputs.read_rentals(spark, sample_dir), "2012-01"
        ),
        trends.report(
            trends.summarise_series(inputs.read_observations(spark, sample_dir))
        ),
    ]
    assert [get_executed_plan(report).count("FileScan") for report in reports] == [1, 1]


def test_top_words_avoids_global_sort(spark, sample_dir):
    plan = get_executed_plan(corpus.top_words(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_scan_pushes_down_month_filter_and_prunes_columns(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(rentals.mean_daily_total(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(dteday,2012-01-01), LessThanOrEqual(dteday,2012-01-31)"
        in plan
    )
    assert "ReadSchema: struct<dteday:date,cnt:bigint>" in plan
