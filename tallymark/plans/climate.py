"""Batch jobs that clean daily weather readings and measure each station's warming."""

import math
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from tallymark.operators import climate_types, extremes, readings, stations, trends
from tallymark.operators.layout import repartition_small_scan
from tallymark.operators.trends import EARLY, LATE, Period
from tallymark.plans import inputs
from tallymark.sources import sinks
from tallymark.sources.delimited import WEATHER_COLUMNS, read_csv_columns
from tallymark.sources.file_ledger import ProcessedFileLog
from tallymark.sources.scratch import resolve_output_folder, snapshot
from tallymark.sources.stored_table import StoredTable
from tallymark.sources.tables import read_table


def climate_report(
    spark: SparkSession,
    csv_path: str,
    k: int = 5,
    early_decade: int = EARLY.first_year,
    late_decade: int = LATE.first_year,
    multi_line: bool = False,
) -> DataFrame:
    """Report the stations' slopes and decade deltas from a weather CSV, in a single scan."""
    raw = repartition_small_scan(
        read_csv_columns(spark, csv_path, WEATHER_COLUMNS, multi_line), "obs_date"
    )
    periods = Period.decade(early_decade), Period.decade(late_decade)
    return trends.report(trends.summarise_series(readings.clean(raw), *periods), k)


def clean_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw readings into typed observations with year, Julian day and mean temperature.

    Writes the table ``observations``.
    """
    out_path = resolve_output_folder(spark, out_dir, "observations")
    return sinks.write_table(
        inputs.read_observations(spark, data_dir), f"{out_path}/observations"
    )


def reading_quality_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each station's valid readings, and its rejected readings by reason.

    Writes the table ``rejected``: the invalid rows unchanged, each with its ``reason``.
    """
    out_path = resolve_output_folder(spark, out_dir, "reading-audit")
    validation_counts = snapshot(
        readings.count_validation_results(inputs.read_raw_readings(spark, data_dir))
    ).df
    sinks.write_table(
        readings.get_rejected_rows(validation_counts), f"{out_path}/rejected"
    )
    return readings.audit(validation_counts)


def upsert_latest_readings(
    spark: SparkSession,
    data_dir: str,
    loads: int = 3,
    out_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Upsert the latest reading per station and day, in incremental loads.

    Merges into the versioned table ``latest`` and logs the processed input files in ``files``.
    A rerun reads only files that are new or whose size or timestamp changed, and merges only the
    load dates that differ. ``since`` defers readings loaded before that time to a later run.
    """
    if loads < 1:
        raise ValueError(f"at least one load is needed, not {loads}")
    out_path = resolve_output_folder(spark, out_dir, "latest-readings")
    valid_readings = readings.get_valid_readings(
        read_table(spark, data_dir, "station_readings"), "loaded_at"
    )
    table = StoredTable(
        spark,
        f"{out_path}/latest",
        readings.latest(valid_readings).schema,
        readings.latest,
    )
    file_log = ProcessedFileLog(spark, f"{out_path}/files")
    for batch in file_log.pending(data_dir, "station_readings"):
        raw = repartition_small_scan(batch.rows, "obs_date")
        if since:
            is_recent = col("loaded_at") >= lit(since).cast("timestamp_ntz")
            _merge_new_loads(table, raw.filter(is_recent), loads)
        else:
            _merge_new_loads(table, raw, loads)
            file_log.record(batch)
    return table.read()


def reading_outliers(
    spark: SparkSession,
    data_dir: str,
    max_score: float = 3.5,
    out_dir: str | None = None,
) -> DataFrame:
    """Detect temperature outliers per station and calendar month.

    Writes ``readings``: the outliers with their score in partition ``is_outlier=true``, and all
    other observations, ready for the trend operators, in ``is_outlier=false``.
    """
    scored = extremes.screen(inputs.read_observations(spark, data_dir), max_score)
    stat_cols = ("median_tavg", "mad", "score")
    is_outlier = col("is_outlier")
    masked = scored.withColumns(
        {name: when(is_outlier, col(name)) for name in stat_cols}
    )
    out_path = resolve_output_folder(spark, out_dir, "screened-readings")
    outliers = sinks.write_table(masked, f"{out_path}/readings", "is_outlier").filter(
        is_outlier
    )
    return outliers.select(*readings.SERIES_KEYS, "obs_date", "tavg", *stat_cols)


def trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's linear temperature trend."""
    return trends.compute_slopes(inputs.read_observations(spark, data_dir))


def top_slopes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """List the ``k`` fastest-warming stations."""
    return trends.get_top_series(trend_slopes(spark, data_dir), "beta", k)


def slope_five_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive fraction and exact quartiles of the stations' slopes."""
    return trends.compute_exact_distribution(trend_slopes(spark, data_dir), "beta")


def period_means(
    spark: SparkSession,
    data_dir: str,
    early_decade: int = EARLY.first_year,
    late_decade: int = LATE.first_year,
) -> DataFrame:
    """Compute each station's mean temperature in each of two decades."""
    periods = Period.decade(early_decade), Period.decade(late_decade)
    return trends.compute_period_means(
        _read_period_observations(spark, data_dir, *periods), *periods
    )


def period_delta(
    spark: SparkSession,
    data_dir: str,
    early_decade: int = EARLY.first_year,
    late_decade: int = LATE.first_year,
) -> DataFrame:
    """Compute each station's change in mean temperature between two decades, in Celsius."""
    periods = Period.decade(early_decade), Period.decade(late_decade)
    return trends.compute_period_delta(
        _read_period_observations(spark, data_dir, *periods), *periods
    )


def top_period_deltas(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """List the stations that warmed most from the 1910s to the 2010s."""
    return trends.get_top_series(period_delta(spark, data_dir), "delta_c", k)


def delta_five_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive fraction and exact quartiles of the decade deltas; 0 if none exist."""
    return trends.compute_exact_distribution(
        period_delta(spark, data_dir), "delta_c"
    ).fillna(0)


def trend_delta_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each station's trend and decade delta agree in direction."""
    return trends.compare_trend_and_delta(
        trends.summarise_series(inputs.read_observations(spark, data_dir))
    )


def decade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean per decade and its change from the previous decade."""
    return trends.compute_decade_changes(inputs.read_observations(spark, data_dir))


def yearly_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean yearly anomaly across stations, relative to their monthly baselines."""
    return trends.compute_yearly_anomaly(inputs.read_observations(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each station's series, to help assess its trend."""
    return stations.compute_coverage(inputs.read_observations(spark, data_dir))


def station_temperature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-number summary of temperatures per station and calendar month."""
    return stations.compute_monthly_quartiles(inputs.read_observations(spark, data_dir))


def station_warm_spells(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days that are unusually warm for the station and month."""
    return extremes.find_warm_spells(
        inputs.read_observations(spark, data_dir), min_days
    )


def robust_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's Theil-Sen slope, which is robust to a few outlier years."""
    return stations.compute_theil_sen_slopes(inputs.read_observations(spark, data_dir))


def seasonal_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend and annual cycle per station, to avoid bias from uneven seasonal coverage."""
    return stations.fit_seasonal_model(inputs.read_observations(spark, data_dir))


def station_climate_clusters(
    spark: SparkSession, data_dir: str, k: int = 6
) -> DataFrame:
    """Cluster the stations into climate types by their monthly mean temperatures."""
    profiles = climate_types.compute_monthly_profiles(
        inputs.read_observations(spark, data_dir)
    )
    return climate_types.cluster(profiles, k)


def _merge_new_loads(table: StoredTable, raw: DataFrame, loads: int) -> None:
    """Merge readings from new or changed load dates into ``table``, oldest first."""
    valid_snapshot = snapshot(readings.get_valid_readings(raw, "loaded_at"))
    # Collect one row per load date; the date and a checksum of its readings form the load ID.
    load_date = col("loaded_at").cast("date")
    checksum = F.sum(xxhash64(*valid_snapshot.df.columns).cast("decimal(38,0)"))
    daily_checksums = valid_snapshot.df.groupBy(load_date).agg(checksum).collect()
    load_ids = {date: f"{date}:{hash_sum}" for date, hash_sum in daily_checksums}
    merged_ids = table.loads
    pending = sorted(
        date for date, load_id in load_ids.items() if load_id not in merged_ids
    )
    for dates in batched(pending, math.ceil(len(pending) / loads) or 1):
        table.merge(
            readings.latest(valid_snapshot.df.filter(load_date.isin(*dates))),
            map(load_ids.get, dates),
        )
    valid_snapshot.release()


def _read_period_observations(
    spark: SparkSession, data_dir: str, early: Period, late: Period
) -> DataFrame:
    raw = inputs.read_raw_readings(spark, data_dir)
    return readings.clean(raw.filter(early.may_hold() | late.may_hold()))
