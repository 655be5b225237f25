"""Test the climate report on CSV input, and station jobs whose results SQL cannot express."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_from_unix_date, floor, lit, pmod

from tallymark.operators import climate_types, extremes
from tallymark.plans import climate, climate_sql
from tests import awkward_rows
from tests.brute_force import quantile_range
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    rows,
    run_sql,
    write_files,
    write_tables,
)

# Synthetic test data; the last two lines are malformed.
WEATHER_CSV = '''"TMIN","DATE","PRCP","NAME","STATION","TMAX"
"20","1910-01-01","T","ALPHA, ""SE""","A","40"
"29","20100101","","ALPHA, ""SE""","A","49"
30,2010-01-01,,BETA,B,50
30,2010-01-01,,GAMMA,C,50
40,2010-01-01,,GAMMA,C,60
50,2015-06-01,,DELTA ,D,70
48,2015-06-03,,DELTA ,D,68
48,2015-06-04,,DELTA ,D,
48,2015-06-05
'''


def read_station_series(data_dir):
    series = defaultdict(list)
    for station, name, day, _, jdn, tavg in run_sql(
        data_dir, climate_sql.CLEAN_OBSERVATIONS
    )[1]:
        series[station, name].append((day, jdn, tavg))
    return series


def get_statistics(report, measure):
    return {
        row.statistic: (
            row.approx_amount if row.statistic in ("q1", "median", "q3") else row.amount
        )
        for row in report
        if row.measure == measure and row.place == 0
    }


def test_report(spark, tmp_path):
    report = climate.climate_report(
        spark, write_files(tmp_path, {"w.csv": WEATHER_CSV})
    ).collect()
    assert get_statistics(report, "records") == {"count": 7}
    positive_slope = pytest.approx(9 / 36525)
    assert get_statistics(report, "slope") == dict(
        count=2,
        positive_fraction=0.5,
        min=-1,
        q1=-1,
        median=-1,
        q3=positive_slope,
        max=positive_slope,
    )
    assert get_statistics(report, "delta") == dict(
        count=1, positive_fraction=1, min=5, q1=5, median=5, q3=5, max=5
    )
    assert sorted(tuple(row) for row in report if row.place) == [
        ("delta", "top", 1, "A", 'ALPHA, "SE"', 5, None),
        ("slope", "top", 1, "A", 'ALPHA, "SE"', positive_slope, None),
        ("slope", "top", 2, "D", "DELTA ", -1, None),
    ]


def test_report_without_readings(spark, tmp_path):
    input_dir = write_files(tmp_path, {"w.csv": WEATHER_CSV.splitlines()[0]})
    report = climate.climate_report(spark, input_dir).collect()
    other_stats = ["positive_fraction", "min", "q1", "median", "q3", "max"]
    assert get_statistics(report, "records") == {"count": 0}
    assert get_statistics(report, "slope") == {"count": 0} | dict.fromkeys(other_stats)
    assert get_statistics(report, "delta") == {"count": 0} | dict.fromkeys(
        other_stats, 0
    )


def test_slopes_match_exact_arithmetic(spark, sample_dir):
    series = read_station_series(sample_dir)
    for station, name, n, beta in rows(climate.trend_slopes(spark, sample_dir)):
        points = [(jdn, Fraction(tavg)) for _, jdn, tavg in series[station, name]]
        mean = Fraction(sum(x for x, _ in points), n)
        expected = sum((x - mean) * y for x, y in points) / sum(
            (x - mean) ** 2 for x, _ in points
        )
        assert beta == pytest.approx(float(expected), abs=1e-12, rel=1e-12)


def test_audit_quarantines_rejected_rows_unchanged(spark, awkward_dir, tmp_path):
    climate.reading_quality_audit(spark, awkward_dir, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    invalid_date_rows = [row for row in awkward_rows.STATION_READINGS if row[0] == "F"]
    assert_same_rows(
        rows(rejected_df.filter("reason = 'bad_date'").drop("reason")),
        invalid_date_rows,
    )


def test_upsert_is_idempotent_regardless_of_batching(spark, awkward_dir, tmp_path):
    for num_loads in (5, 1):
        latest_df = climate.upsert_latest_readings(
            spark, awkward_dir, num_loads, str(tmp_path)
        )
        assert_matches_sql(latest_df, awkward_dir, climate_sql.LATEST_READINGS)


def test_upsert_backfills_older_loads(spark, awkward_dir, tmp_path):
    recent_df = climate.upsert_latest_readings(
        spark, awkward_dir, 1, str(tmp_path), "2025-03-06"
    )
    assert rows(recent_df.select("station", "station_name", "tmax")) == [
        ("C", "Gamma", 60.0)
    ]
    backfilled_df = climate.upsert_latest_readings(spark, awkward_dir, 1, str(tmp_path))
    assert_matches_sql(backfilled_df, awkward_dir, climate_sql.LATEST_READINGS)


def test_upsert_writes_only_incremental_changes(spark, tmp_path):
    def run_upsert(readings):
        data_dir = write_tables(tmp_path, station_readings=readings)
        latest_df = climate.upsert_latest_readings(
            spark, data_dir, 1, f"{tmp_path}/out"
        )
        return sorted(row.tmax for row in latest_df.collect()), set(
            tmp_path.glob("out/latest/part-*")
        )

    history = [
        ("A", "a", f"2020-01-0{n}", None, "1", "0", datetime(2025, 1, 1))
        for n in (1, 2, 3)
    ]
    corrected = [*history, ("A", "a", "20200102", None, "9", "0", datetime(2025, 1, 2))]
    _, initial_parts = run_upsert(history)
    values, parts = run_upsert(corrected)
    assert values == [1, 1, 9] and run_upsert(corrected) == (values, parts)
    assert [
        spark.read.parquet(str(part)).count() for part in parts - initial_parts
    ] == [1]


def make_daily_readings(station, start_date, temperatures):
    """Build raw readings for consecutive days, skipping days whose temperature is None."""
    return [
        (
            station,
            "x",
            str(start_date + timedelta(n)),
            None,
            repr(t),
            repr(t),
            datetime(2025, 1, 1),
        )
        for n, t in enumerate(temperatures)
        if t is not None
    ]


@pytest.mark.parametrize("is_huge", [False, True])
def test_outliers(spark, request, tmp_path, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    start = date(2020, 1, 1)
    readings = make_daily_readings(
        "A", start, [100, 1, 2, 3, 4, 5, 6, 7, 8]
    ) + make_daily_readings("A", start, [100])
    readings += make_daily_readings("few", start, [100, 1, 2, 3]) + make_daily_readings(
        "flat", start, [100] + [5] * 12
    )
    data_dir = write_tables(tmp_path, station_readings=readings)
    outliers_df = climate.reading_outliers(spark, data_dir, out_dir=f"{tmp_path}/out")
    assert_same_rows(
        rows(outliers_df), [("A", "x", start, 100.0, 5.5, 2.5, 0.6745 * 94.5 / 2.5)] * 2
    )
    assert spark.read.parquet(f"{tmp_path}/out/readings/is_outlier=false").count() == 25


def test_warm_spells_span_year_boundary_and_end_at_missing_day(spark, tmp_path):
    winter_temps = [10] * 29 + [12, 15, 11] + [10] * 30
    readings = make_daily_readings(
        "A", date(2019, 12, 1), winter_temps
    ) + make_daily_readings("A", date(2019, 12, 31), [19])
    readings += make_daily_readings(
        "B", date(2020, 1, 1), [10] * 27 + [20, 20, None, 20]
    )
    spells_df = climate.station_warm_spells(
        spark, write_tables(tmp_path, station_readings=readings)
    )
    assert rows(spells_df) == [
        ("A", "x", date(2019, 12, 30), date(2020, 1, 1), 3, 17, 10)
    ]


def test_warm_spells_handle_edge_case_dates_duplicates_and_invalid_rows(
    spark, tmp_path
):
    # Cover the min and max dates, a leap day, the Gregorian cutover, the epoch and a DST change.
    starts = [date(1, 1, 1), date(9999, 12, 29), date(2020, 2, 28), date(1582, 10, 7)]
    starts += [date(1969, 12, 31), date(2021, 9, 24)]
    readings = [
        row for start in starts for row in make_daily_readings("A", start, [20, 22, 21])
    ] * 2
    readings += make_daily_readings("A", date(2000, 1, 1), [10] * 1096)
    valid_row = make_daily_readings("A", date(2020, 3, 2), [30])[0]
    for column in (0, 1, 2, 4, 5):
        readings += [
            (*valid_row[:column], invalid, *valid_row[column + 1 :])
            for invalid in (None, "")
        ]
    spells_df = climate.station_warm_spells(
        spark, write_tables(tmp_path, station_readings=readings)
    )
    expected = [
        ("A", "x", start, start + timedelta(2), 3, 22.0, 33.0) for start in starts
    ]
    assert_same_rows(rows(spells_df), expected)


def test_warm_spells_preaggregate_duplicates_and_shuffle_once(spark, shuffled):
    def measure_shuffle(rows_per_day):
        day = (col("id") / rows_per_day).cast("int")
        station = floor(day / 3000).cast("string")
        observations_df = spark.range(10_000 * rows_per_day).select(
            station.alias("station"),
            concat(lit("Field "), station).alias("station_name"),
            date_from_unix_date(day).alias("obs_date"),
            (pmod(F.hash(day), 200) / 2).alias("tavg"),
        )
        return shuffled(
            lambda: get_executed_plan(extremes.find_warm_spells(observations_df))
        )

    (plan, baseline_size), (_, size_with_duplicates) = measure_shuffle(
        1
    ), measure_shuffle(50)
    assert plan.count("Exchange") == 1
    assert 0 < size_with_duplicates < 2 * baseline_size


def test_seasonal_model_has_zero_rmse_on_noise_free_series(spark, tmp_path):
    years = [(n - 3652) / 365.25 for n in range(1500)]
    seasonal_terms = [
        90 * math.sin(math.tau * t) - 70 * math.cos(math.tau * t) for t in years
    ]
    exact = [
        50 + 0.3 * t + seasonal_term for t, seasonal_term in zip(years, seasonal_terms)
    ]
    noisy = [value + 5 * (-1) ** n for n, value in enumerate(exact)]
    readings = make_daily_readings("A", date(1990, 1, 1), exact) + make_daily_readings(
        "B", date(1990, 1, 1), noisy
    )
    fits_df = climate.seasonal_trend_model(
        spark, write_tables(tmp_path, station_readings=readings)
    )
    exact_fit, noisy_fit = sorted(rows(fits_df))
    assert_same_rows([exact_fit], [("A", "x", 1500, 50.0, 0.3, 90.0, -70.0, 0.0)])
    assert noisy_fit[-1] == pytest.approx(5, abs=1e-3)


def test_monthly_quartiles(spark, medium_dir):
    monthly_temps = defaultdict(list)
    for key, readings in read_station_series(medium_dir).items():
        for day, _, tavg in readings:
            monthly_temps[*key, day.month].append(tavg)
    actual = rows(climate.station_temperature_quartiles(spark, medium_dir))
    assert sorted(row[:3] for row in actual) == sorted(monthly_temps)
    for station, name, month, n, min_temp, *quartiles, max_temp in actual:
        values = sorted(monthly_temps[station, name, month])
        assert (n, min_temp, max_temp) == (len(values), values[0], values[-1])
        assert all(
            q in quantile_range(values, p) for q, p in zip(quartiles, (0.25, 0.5, 0.75))
        )


def test_seasonal_model_matches_least_squares(spark, sample_dir):
    expected = []
    for key, readings in read_station_series(sample_dir).items():
        days, jdns, tavg = zip(*readings)
        if (
            len({day.month for day in days}) == 12
            and len({day.year for day in days}) > 1
        ):
            t = (np.array(jdns) - 2451545) / 365.25
            design = np.column_stack(
                [t**0, t, np.sin(math.tau * t), np.cos(math.tau * t)]
            )
            coefficients = np.linalg.lstsq(design, tavg)[0]
            rmse = math.sqrt(np.mean((design @ coefficients - tavg) ** 2))
            expected.append((*key, len(readings), *coefficients.tolist(), rmse))
    assert expected
    assert_same_rows(rows(climate.seasonal_trend_model(spark, sample_dir)), expected)


def assert_good_clusters(assignments, profiles, k=6):
    assert sorted(row[:2] for row in assignments) == sorted(profiles)
    points = np.array([profiles[row[:2]] for row in assignments])
    labels = np.array([row[2] for row in assignments])
    distances = np.array([row[3] for row in assignments])
    assert min(k, len(np.unique(points, axis=0))) <= len(set(labels))
    assert set(labels) <= set(range(k))

    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    assigned_distances = np.linalg.norm(
        points - [centroids[label] for label in labels], axis=1
    )
    nearest_distances = np.min(
        [np.linalg.norm(points - c, axis=1) for c in centroids.values()], axis=0
    )
    assert distances == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= nearest_distances + 1e-9) >= 0.95

    keys_by_mean_temp = sorted(profiles, key=lambda key: (np.mean(profiles[key]), key))
    sorted_profiles = np.array([profiles[key] for key in keys_by_mean_temp])
    bands = [band for band in np.array_split(sorted_profiles, k) if len(band)]
    assert (
        np.sum(assigned_distances**2)
        <= sum(np.sum((band - band.mean(axis=0)) ** 2) for band in bands) + 1e-6
    )


def test_climate_clusters(spark, medium_dir):
    profiles = {}
    for key, readings in read_station_series(medium_dir).items():
        monthly_temps = [
            [tavg for day, _, tavg in readings if day.month == m + 1] for m in range(12)
        ]
        if all(monthly_temps):
            profiles[key] = [np.mean(temps) for temps in monthly_temps]
    assert_good_clusters(
        rows(climate.station_climate_clusters(spark, medium_dir)), profiles
    )


@pytest.mark.parametrize(
    "levels", [[0] * 20 + [1, 2, 3, 50, 51], [4, 4, 4, 4, 4, 4, 4, 9], [1, 2]]
)
def test_clustering_handles_few_or_duplicate_profiles(spark, levels):
    profiles = {
        (f"S{n:02}", "x"): [float(level)] * 12 for n, level in enumerate(levels)
    }
    profiles_df = spark.createDataFrame(
        [(*key, profile) for key, profile in profiles.items()],
        "station string, station_name string, profile array<double>",
    )
    assert_good_clusters(rows(climate_types.cluster(profiles_df)), profiles)


def test_no_clusters_without_profiles(spark, awkward_dir):
    assert rows(climate.station_climate_clusters(spark, awkward_dir)) == []


def test_clustering_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(climate_types, "_MAX_ITERATIONS", 0)
    with pytest.raises(RuntimeError, match="did not settle"):
        climate.station_climate_clusters(spark, sample_dir)
