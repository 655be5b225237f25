"""Mineral value aggregations and rankings for star systems."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators import planets
from tallymark.operators.layout import sort_small_report
from tallymark.plans import inputs
from tallymark.sources import faults, sinks
from tallymark.sources.scratch import resolve_output_folder, snapshot


def star_system_totals(
    spark: SparkSession,
    lines_path: str,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Sum mineral value by star system from planet CSV files.

    Writes tab-separated ``totals``, and any malformed lines to ``rejected``.
    """
    output_path = resolve_output_folder(spark, out_dir, "system-totals")
    totals = _compute_totals_from_files(spark, lines_path, strict, out_dir)
    sinks.write_lines(totals, f"{output_path}/totals")
    return totals


def top_star_systems(
    spark: SparkSession,
    lines_path: str,
    k: int = 10,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the top ``k`` star systems by total mineral value from planet CSV files.

    Writes the tab-separated ``top``, and any malformed lines to ``rejected``.
    """
    output_path = resolve_output_folder(spark, out_dir, "top-systems")
    top_systems = snapshot(
        planets.get_top_systems(
            _compute_totals_from_files(spark, lines_path, strict, out_dir), k
        )
    ).df
    sinks.write_lines(
        sort_small_report(top_systems, "place").drop("place"), f"{output_path}/top"
    )
    return top_systems


def planet_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every planet line into typed fields and a status.

    Writes ``lines``, partitioned into valid typed records and rejected lines with their raw text.
    """
    output_path = resolve_output_folder(spark, out_dir, "planet-records")
    records = inputs.read_planet_records(spark, data_dir, "line_no")
    stored_records = sinks.write_partitioned_lines(
        records, ~planets.is_valid(), f"{output_path}/lines"
    )
    return stored_records.drop("raw_line", "rejected")


def constellation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mineral value by star, by constellation and overall."""
    return planets.rollup_by_constellation(inputs.read_planet_records(spark, data_dir))


def top_systems_per_constellation(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the top ``k`` star systems by total mineral value in each constellation."""
    totals = planets.compute_system_totals(
        inputs.read_planet_records(spark, data_dir), "constellation"
    )
    return planets.get_top_systems(totals, k, "constellation")


def _compute_totals_from_files(
    spark: SparkSession, lines_path: str, strict: bool, out_dir: str | None
) -> DataFrame:
    records = planets.parse_lines(inputs.read_text_lines(spark, lines_path))
    totals_and_errors = planets.aggregate_totals_and_errors(
        faults.with_parse_error(records, planets.is_malformed())
    )
    return faults.quarantine_malformed(totals_and_errors, out_dir, strict).drop("n")
