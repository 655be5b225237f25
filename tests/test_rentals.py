"""Tests for the rentals report on CSV input and for the demand model."""

import math
from datetime import date, datetime, timedelta

import pytest

from tallymark.plans import rentals
from tests.support import (
    assert_same_rows,
    rows,
    run_sql,
    write_files,
    write_tables,
    read_output_lines,
)

BASELINE_ERRORS_SQL = """
WITH records AS (
    SELECT DISTINCT *, dteday < DATE '2012-10-01' AS is_training FROM hourly_rentals
    WHERE site_id IS NOT NULL AND dteday IS NOT NULL AND hr IS NOT NULL AND cnt IS NOT NULL
)
SELECT record_id, cnt - coalesce(avg(cnt) FILTER (is_training) OVER (PARTITION BY site_id),
                                 avg(cnt) FILTER (is_training) OVER ())
FROM records QUALIFY NOT is_training
"""


def rmse(errors):
    return math.sqrt(sum(error * error for error in errors) / len(errors))


def record(
    record_id, site_id, day, hour, count, temp=10.0, humidity=50, is_working_day=True
):
    return (
        record_id,
        site_id,
        day,
        hour,
        is_working_day,
        temp,
        humidity,
        count,
        datetime(2013, 1, 1),
    )


def test_report_computes_metrics_and_registers_view(spark, tmp_path):
    lines = [
        "cnt,note,dteday,hr",
        "10,,2011-12-31,8",
        '20,"a,b",2012-01-01,8',
        "40,,2012-01-01,17",
    ]
    lines += [
        "20,,2012-01-02,17",
        "30,,2012-02-01,9",
        "30,,2012-02-01,",
        ",,2012-01-03,0",
    ]
    path = write_files(tmp_path, {"rentals.csv": "\n".join(lines)})
    assert_same_rows(
        rows(rentals.rental_report(spark, path, view="bikes")),
        [
            ("row_count", 0, None, 7.0),
            ("mean_hourly", 0, None, 25.0),
            ("mean_daily_total", 0, None, 40.0),
            ("top_hour", 1, 9, 30.0),
            ("top_hour", 2, 17, 30.0),
            ("top_hour", 3, None, 30.0),
            ("top_hour", 4, 8, 15.0),
            ("top_hour", 5, 0, None),
        ],
    )
    assert rows(spark.sql("SELECT max(dteday), sum(cnt) FROM bikes")) == [
        (date(2012, 2, 1), 150)
    ]


def test_model_beats_site_mean_baseline_on_holdout_set(spark, medium_dir, tmp_path):
    predictions = rentals.rental_demand_model(
        spark, medium_dir, out_dir=str(tmp_path)
    ).collect()
    baseline_errors = dict(run_sql(medium_dir, BASELINE_ERRORS_SQL)[1])
    assert sorted(row.record_id for row in predictions) == sorted(baseline_errors)

    rmse_values = [
        rmse([row.predicted_cnt - row.cnt for row in predictions]),
        rmse(baseline_errors.values()),
    ]
    assert rmse_values[0] < 0.6 * rmse_values[1]
    reported = dict(line.split(": ") for line in read_output_lines(tmp_path / "errors"))
    assert_same_rows(
        [(float(reported["model_rmse"]), float(reported["baseline_rmse"]))],
        [rmse_values],
    )


def test_model_handles_edge_case_features_and_ignores_holdout_labels(
    spark, tmp_path_factory
):
    training = [
        record(
            n, n % 3, date(2012, 1, 1) + timedelta(n), n % 5, n % 3 * (n % 5), temp=None
        )
        for n in range(60)
    ]
    holdout_date = date(2012, 10, 1)

    def predict(count):
        holdout = [
            record(100, 1, holdout_date, 4, count),
            record(101, 99, holdout_date, 23, count, math.nan, None, None),
            record(102, 2, date(9999, 1, 1), -7, count, math.inf, 10**9),
            record(103, 0, holdout_date, 1, count),
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("odd"), hourly_rentals=training + holdout
        )
        predictions_df = rentals.rental_demand_model(spark, data_dir)
        return rows(predictions_df.select("record_id", "predicted_cnt"))

    predictions = predict(1)
    assert len(predictions) == 4 and all(0 <= value < 100 for _, value in predictions)
    assert_same_rows(predict(5000), predictions, tolerance=1e-6)


@pytest.mark.parametrize("counts", [[7], [0, 0, -5], [0, 10**15, 3]])
def test_model_handles_degenerate_training_data(spark, tmp_path, counts):
    records = [
        record(n, 1, date(2012, n + 1, 1), n, count) for n, count in enumerate(counts)
    ]
    records += [record(9, 1, date(2012, 12, 1), 1, 0)]
    predictions_df = rentals.rental_demand_model(
        spark, write_tables(tmp_path, hourly_rentals=records)
    )
    assert 0 <= predictions_df.first().predicted_cnt <= max(counts) + 1


def test_no_predictions_without_training_records(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, hourly_rentals=[record(1, 1, date(2012, 11, 1), 1, 1)]
    )
    assert rows(rentals.rental_demand_model(spark, data_dir)) == []
