"""Every batch job with a reference SQL query returns the same results as that query."""

import pytest

from tallymark.plans import (
    climate,
    climate_sql,
    corpus,
    corpus_sql,
    follows,
    follows_sql,
    keys,
    keys_sql,
    planets,
    planets_sql,
    rentals,
    rentals_sql,
    sketches,
    sketches_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    corpus.word_counts: corpus_sql.WORD_COUNTS,
    corpus.top_words: corpus_sql.TOP_WORDS,
    corpus.word_checksum: corpus_sql.WORD_CHECKSUM,
    corpus.word_counts_per_file: corpus_sql.WORD_COUNTS_PER_FILE,
    corpus.merge_word_counts: corpus_sql.MERGE_WORD_COUNTS,
    corpus.dataset_word_summary: corpus_sql.DATASET_WORD_SUMMARY,
    corpus.top_words_per_dataset: corpus_sql.TOP_WORDS_PER_DATASET,
    corpus.word_rank_coverage: corpus_sql.WORD_RANK_COVERAGE,
    corpus.word_file_spread: corpus_sql.WORD_FILE_SPREAD,
    corpus.vocabulary_growth: corpus_sql.VOCABULARY_GROWTH,
    corpus.word_zipf_fit: corpus_sql.WORD_ZIPF_FIT,
    sketches.hll_registers: sketches_sql.HLL_REGISTERS,
    sketches.hll_merge: sketches_sql.HLL_MERGE,
    sketches.hll_estimate: sketches_sql.HLL_ESTIMATE,
    sketches.hll_accuracy_grid: sketches_sql.HLL_ACCURACY_GRID,
    sketches.hll_seed_sweep: sketches_sql.HLL_SEED_SWEEP,
    sketches.hll_estimate_histogram: sketches_sql.HLL_ESTIMATE_HISTOGRAM,
    sketches.hll_error_report: sketches_sql.HLL_ERROR_REPORT,
    keys.hash_keys: keys_sql.HASH_KEYS,
    keys.hash_bucket_histogram: keys_sql.HASH_BUCKET_HISTOGRAM,
    keys.hash_collisions_by_width: keys_sql.HASH_COLLISIONS_BY_WIDTH,
    keys.hash_seed_comparison: keys_sql.HASH_SEED_COMPARISON,
    keys.hll_coordinates: keys_sql.HLL_COORDINATES,
    rentals.rental_hour_means: rentals_sql.RENTAL_HOUR_MEANS,
    rentals.top_hours: rentals_sql.TOP_HOURS,
    rentals.rental_daily_totals: rentals_sql.RENTAL_DAILY_TOTALS,
    rentals.mean_daily_total: rentals_sql.MEAN_DAILY_TOTAL,
    rentals.rental_monthly_summary: rentals_sql.RENTAL_MONTHLY_SUMMARY,
    rentals.rental_site_peak_hours: rentals_sql.RENTAL_SITE_PEAK_HOURS,
    rentals.rental_site_trends: rentals_sql.RENTAL_SITE_TRENDS,
    planets.planet_records: planets_sql.PLANET_RECORDS,
    planets.constellation_rollup: planets_sql.CONSTELLATION_ROLLUP,
    planets.top_systems_per_constellation: planets_sql.TOP_SYSTEMS_PER_CONSTELLATION,
    follows.out_degree_summary: follows_sql.OUT_DEGREE_SUMMARY,
    follows.in_degree_summary: follows_sql.IN_DEGREE_SUMMARY,
    follows.adjacency_records: follows_sql.ADJACENCY_RECORDS,
    follows.follow_edges: follows_sql.FOLLOW_EDGES,
    follows.user_degrees: follows_sql.USER_DEGREES,
    follows.degree_distribution: follows_sql.DEGREE_DISTRIBUTION,
    follows.top_followed_users: follows_sql.TOP_FOLLOWED_USERS,
    follows.mutual_follows: follows_sql.MUTUAL_FOLLOWS,
    follows.follower_lists: follows_sql.FOLLOWER_LISTS,
    follows.follow_graph_growth: follows_sql.FOLLOW_GRAPH_GROWTH,
    follows.follow_triangles: follows_sql.FOLLOW_TRIANGLES,
    follows.follow_suggestions: follows_sql.FOLLOW_SUGGESTIONS,
    climate.clean_observations: climate_sql.CLEAN_OBSERVATIONS,
    climate.reading_quality_audit: climate_sql.READING_QUALITY_AUDIT,
    climate.upsert_latest_readings: climate_sql.LATEST_READINGS,
    climate.reading_outliers: climate_sql.READING_OUTLIERS,
    climate.station_warm_spells: climate_sql.STATION_WARM_SPELLS,
    climate.trend_slopes: climate_sql.TREND_SLOPES,
    climate.top_slopes: climate_sql.TOP_SLOPES,
    climate.slope_five_numbers: climate_sql.SLOPE_FIVE_NUMBERS,
    climate.period_means: climate_sql.PERIOD_MEANS,
    climate.period_delta: climate_sql.PERIOD_DELTA,
    climate.top_period_deltas: climate_sql.TOP_PERIOD_DELTAS,
    climate.delta_five_numbers: climate_sql.DELTA_FIVE_NUMBERS,
    climate.trend_delta_agreement: climate_sql.TREND_DELTA_AGREEMENT,
    climate.decade_changes: climate_sql.DECADE_CHANGES,
    climate.yearly_temperature_anomaly: climate_sql.YEARLY_TEMPERATURE_ANOMALY,
    climate.station_coverage: climate_sql.STATION_COVERAGE,
    climate.robust_trend_slopes: climate_sql.ROBUST_TREND_SLOPES,
}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])
