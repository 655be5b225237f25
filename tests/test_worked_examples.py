"""Check jobs against hand-computed results on synthetic data with ties, gaps, duplicates and nulls."""

import math
from datetime import date, datetime

import pytest

from tallymark.plans import climate, corpus, follows, keys, planets, rentals
from tests.awkward_rows import march_timestamp, number_lines
from tests.support import assert_same_rows, rows, write_tables

CELSIUS_PER_FAHRENHEIT = 5 / 9

CORPUS_FILES = [
    ("a/1.txt", "a", march_timestamp(1), "y x x z"),
    ("a/2.txt", "a", march_timestamp(3), "x y y"),
    ("a/3.txt", "a", march_timestamp(3), None),
    ("b/4.txt", "b", march_timestamp(4), "x w x"),
    ("b/5.md", "b", march_timestamp(5), "v"),
]
# The published hashes of these keys with seed 0x9747b28c are 0x704b81dc, 0x7fa09ea6,
# 0x74875592 and 0xc84a62dd.
KEY_LINES = number_lines(["test", "a", "ab", "abc", "a"])
FOLLOW_LINES = number_lines(["1: 2, 2, 3", "2: 1 2", "1: 3", "4:", "5: x"])
PLANET_LINES = number_lines(
    f"{constellation},{star},I,x,x,{value}"
    for constellation, star, value in [
        *[
            ("Lyra", "Alpha", 5),
            ("Lyra", "Alpha", -2),
            ("Lyra", "Beta", 3),
            ("Lyra", "Prime", 3),
        ],
        *[("Lyra", "Gamma", 9), ("Crux", "Prime", -1), ("Crux", "Beta", "many")],
    ]
)
HOURLY_RENTALS = [
    (record_id, site, day, hour, is_working_day, None, None, count, march_timestamp(1))
    for record_id, (site, day, hour, is_working_day, count) in enumerate(
        [
            (1, date(2011, 1, 1), 8, True, 10),
            (1, date(2011, 1, 1), 9, True, 20),
            (1, date(2011, 1, 3), 8, True, 30),
            (1, date(2011, 1, 4), 7, False, 2),
            (1, date(2011, 1, 5), 7, False, None),
            (2, date(2012, 1, 9), 6, None, 50),
            (None, date(2012, 2, 1), 6, True, 7),
            (2, None, 6, True, 4),
        ]
    )
]
STATION_READINGS = [
    (station, "x", day, None, tavg, tavg, datetime(2025, 1, 1))
    for station, day, tavg in [
        ("A", "1910-01-01", "10"),
        ("A", "19100101", "14"),
        ("A", "2010-01-01", "30"),
        ("B", "1919-12-31", "20"),
        ("B", "2019-12-31", "11"),
        ("C", "2009-12-30", "1"),
        ("C", "2009-12-31", "2"),
        ("C", "2010-01-01", "3"),
        ("C", "2010-01-05", "7"),
        ("C", "2010-01-06", None),
        ("D", "1920-01-01", "5"),
    ]
]

EXPECTED = {
    corpus.word_counts_per_file: [
        *[("a/1.txt", "x", 2), ("a/1.txt", "y", 1), ("a/1.txt", "z", 1)],
        *[
            ("a/2.txt", "x", 1),
            ("a/2.txt", "y", 2),
            ("b/4.txt", "w", 1),
            ("b/4.txt", "x", 2),
        ],
    ],
    corpus.top_words_per_dataset: [
        *[("a", 1, "x", 3, 3 / 7), ("a", 2, "y", 3, 3 / 7), ("a", 3, "z", 1, 1 / 7)],
        *[("b", 1, "x", 2, 2 / 3), ("b", 2, "w", 1, 1 / 3)],
    ],
    corpus.word_rank_coverage: [
        ("x", 5, 1, 5, 0.5),
        ("y", 3, 2, 8, 0.8),
        ("w", 1, 3, 9, 0.9),
        ("z", 1, 4, 10, 1.0),
    ],
    corpus.word_file_spread: [
        ("w", 1, 1, "b/4.txt", 1),
        ("x", 5, 3, "a/1.txt", 2),
        ("y", 3, 2, "a/2.txt", 2),
        ("z", 1, 1, "a/1.txt", 1),
    ],
    corpus.vocabulary_growth: [
        (date(2025, 3, 1), 1, 3, 3),
        (date(2025, 3, 3), 2, 0, 3),
        (date(2025, 3, 4), 1, 1, 4),
    ],
    rentals.rental_monthly_summary: [
        (date(2011, 1, 1), 3, 62 / 3, date(2011, 1, 1), 30, None),
        (date(2012, 1, 1), 1, 50.0, date(2012, 1, 9), 50, 50 - 62 / 3),
        (date(2012, 2, 1), 1, 7.0, date(2012, 2, 1), 7, None),
    ],
    rentals.rental_site_peak_hours: [
        (1, True, 1, 8, 20.0),
        (1, True, 2, 9, 20.0),
        (1, False, 1, 7, 2.0),
        (2, True, 1, 6, 4.0),
    ],
    # Slope for totals of 30, 30 and 2 on days 0, 2 and 3: (66 - 5 * 62 / 3) / (13 - 25 / 3).
    rentals.rental_site_trends: [(1, 3, 62 / 3, -8.0)],
    planets.constellation_rollup: [
        ("star", "Lyra", "Alpha", 2, 3, 5),
        ("star", "Lyra", "Beta", 1, 3, 3),
        ("star", "Lyra", "Prime", 1, 3, 3),
        ("star", "Lyra", "Gamma", 1, 9, 9),
        ("star", "Crux", "Prime", 1, -1, -1),
        ("constellation", "Lyra", None, 5, 18, 9),
        ("constellation", "Crux", None, 1, -1, -1),
        ("all", None, None, 6, 17, 9),
    ],
    planets.top_systems_per_constellation: [
        ("Lyra", 1, "Gamma Lyra", 9),
        ("Lyra", 2, "Lyra", 3),
        ("Lyra", 3, "Beta Lyra", 3),
        ("Crux", 1, "Crux", -1),
    ],
    follows.user_degrees: [(1, 1, 4, 2), (2, 3, 2, 1), (3, 2, 0, 0), (4, 0, 0, 1)],
    follows.degree_distribution: [
        *[("in", 3, 1, 1), ("in", 2, 1, 2), ("in", 1, 1, 3), ("in", 0, 1, 4)],
        *[("out", 4, 1, 1), ("out", 2, 1, 2), ("out", 0, 2, 4)],
    ],
    follows.top_followed_users: [
        (1, 2, 3, 2, 3 / 6),
        (2, 3, 2, 1, 2 / 6),
        (3, 1, 1, 1, 1 / 6),
        (4, 4, 0, 0, 0.0),
    ],
    follows.mutual_follows: [
        (1, 2, 1, 1, 0.5),
        (2, 1, 1, 1, 1.0),
        (3, 0, 1, 0, None),
        (4, 0, 0, 0, None),
    ],
    climate.period_means: [
        ("A", "x", "1910s", 2, 12.0),
        ("A", "x", "2010s", 1, 30.0),
        ("B", "x", "1910s", 1, 20.0),
        ("B", "x", "2010s", 1, 11.0),
        ("C", "x", "2010s", 2, 5.0),
    ],
    # A rises by 18 and B falls by 9 in a century of 36,525 days; C rises by 1 per day.
    climate.slope_five_numbers: [
        (3, 2 / 3, -9 / 36525, -9 / 36525, 18 / 36525, 1.0, 1.0)
    ],
    climate.delta_five_numbers: [(2, 0.5, -5.0, -5.0, -5.0, 10.0, 10.0)],
    climate.trend_delta_agreement: [
        ("A", "x", 10.0, 10.0, 0.0, True),
        ("B", "x", -5.0, -5.0, 0.0, True),
    ],
    climate.decade_changes: [
        *[("A", "x", 1910, 2, 12.0, None), ("A", "x", 2010, 1, 30.0, None)],
        *[("B", "x", 1910, 1, 20.0, None), ("B", "x", 2010, 1, 11.0, None)],
        *[
            ("C", "x", 2000, 2, 1.5, None),
            ("C", "x", 2010, 2, 5.0, 3.5 * CELSIUS_PER_FAHRENHEIT),
        ],
        ("D", "x", 1920, 1, 5.0, None),
    ],
    # The monthly means are 18 for A and 15.5 for B; C and D have only one year of data per month.
    climate.yearly_temperature_anomaly: [
        *[(1910, 1, -6 * CELSIUS_PER_FAHRENHEIT), (1919, 1, 2.5), (1920, 1, 0.0)],
        *[(2009, 1, 0.0), (2010, 2, 12 / 2 * CELSIUS_PER_FAHRENHEIT), (2019, 1, -2.5)],
    ],
    climate.station_coverage: [
        ("A", "x", 3, 2, date(1910, 1, 1), date(2010, 1, 1), 2 / 36526, 36524, 1),
        ("B", "x", 2, 2, date(1919, 12, 31), date(2019, 12, 31), 2 / 36526, 36524, 1),
        ("C", "x", 4, 4, date(2009, 12, 30), date(2010, 1, 5), 4 / 7, 3, 3),
        ("D", "x", 1, 1, date(1920, 1, 1), date(1920, 1, 1), 1.0, 0, 1),
    ],
    climate.robust_trend_slopes: [
        ("A", "x", 2, 0.18),
        ("B", "x", 2, -0.09),
        ("C", "x", 2, 3.5),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        corpus_files=CORPUS_FILES,
        key_lines=KEY_LINES,
        follow_lines=FOLLOW_LINES,
        planet_lines=PLANET_LINES,
        hourly_rentals=HOURLY_RENTALS,
        station_readings=STATION_READINGS,
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(spark, worked_dir, job):
    assert_same_rows(rows(job(spark, worked_dir)), EXPECTED[job])


def test_hll_registers_and_ranks_match_reference_hashes(spark, worked_dir):
    coordinates_df = keys.hll_coordinates(spark, worked_dir, [0x9747B28C]).drop("seed")
    expected = [
        (0, 92, 2, 2),
        (3, 38, 2, 2),
        (6, 18, 2, 2),
        (9, 93, 1, 1),
        (12, 38, 2, 2),
    ]
    assert_same_rows(rows(coordinates_df), expected)


def test_collisions_and_bucket_distribution_match_reference_hashes(spark, worked_dir):
    # The two low bits of the four distinct hashes are 00, 10, 10 and 01.
    collisions_df = keys.hash_collisions_by_width(
        spark, worked_dir, 0x9747B28C, [1, 2, 8]
    )
    expected = [(1, 4, 2, 3, 3, 3.0), (2, 4, 3, 2, 1, 1.5), (8, 4, 4, 1, 0, 6 / 256)]
    assert sorted(rows(collisions_df)) == expected
    distribution_df = keys.hash_seed_comparison(
        spark, worked_dir, [0x9747B28C], [2, 4]
    ).drop("seed")
    assert_same_rows(rows(distribution_df), [(2, 0, 3, 1.0), (4, 1, 2, 2.0)])


def test_zipf_fit_on_exact_power_law_and_uniform_counts(spark, tmp_path):
    text_by_dataset = {
        "steep": "a " * 36 + "b " * 9 + "c " * 4,
        "flat": "a b c a b c",
        "lone": "a",
    }
    files = [
        (f"{dataset}/1.txt", dataset, march_timestamp(1), text)
        for dataset, text in text_by_dataset.items()
    ]
    fits_df = corpus.word_zipf_fit(spark, write_tables(tmp_path, corpus_files=files))
    expected = [
        ("steep", 3, math.log(36), 2.0, 1.0),
        ("flat", 3, math.log(2), 0.0, None),
    ]
    assert_same_rows(rows(fits_df), expected)


def test_robust_trend_interpolates_median_for_even_slope_count(spark, tmp_path):
    # The six pairwise slopes are 1, 1.5, 2, 25, 33 and 48.5.
    yearly_means = {2000: 0, 2001: 1, 2002: 3, 2004: 100}
    readings = [
        ("A", "x", f"{year}0101", None, str(tavg), str(tavg), march_timestamp(1))
        for year, tavg in yearly_means.items()
    ]
    slopes_df = climate.robust_trend_slopes(
        spark, write_tables(tmp_path, station_readings=readings)
    )
    assert rows(slopes_df) == [("A", "x", 4, 13.5)]
