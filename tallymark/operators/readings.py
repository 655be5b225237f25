"""Validate and clean ``raw`` daily weather readings, whose fields are unparsed strings.

Temperatures are in Fahrenheit. A *series* is keyed by station code and name, so a renamed station
has two series.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
    year,
)

from tallymark.functions.parsing import calendar_date, finite_number, julian_day
from tallymark.operators.layout import explode_range, prevent_pushdown

SERIES_KEYS = ("station", "station_name")
REJECTION_REASONS = ("missing_identity", "bad_date", "bad_temperature")


def validate(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse the date and temperatures, and tag invalid rows with the first matching ``reason``."""
    typed = raw.select(
        *SERIES_KEYS,
        calendar_date(col("obs_date")).alias("obs_date"),
        finite_number(col("tmax")).alias("tmax"),
        finite_number(col("tmin")).alias("tmin"),
        *extra_cols,
    )
    missing_code, missing_name = (coalesce(name, lit("")) == "" for name in SERIES_KEYS)
    reject_conditions = (
        missing_code | missing_name,
        isnull("obs_date"),
        isnull("tmax") | isnull("tmin"),
    )
    return prevent_pushdown(typed).withColumn(
        "reason", coalesce(*map(when, reject_conditions, REJECTION_REASONS))
    )


def validate_with_original(raw: DataFrame) -> DataFrame:
    """Run :func:`validate`, preserving each raw row in the ``original`` struct."""
    return validate(raw.withColumn("original", struct(*raw.columns)), "original")


def get_valid_readings(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the typed readings that pass :func:`validate`."""
    return validate(raw, *extra_cols).filter(isnull("reason")).drop("reason")


def to_observations(typed: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive the year, Julian day ``jdn`` and daily mean temperature ``tavg`` of typed readings."""
    return typed.select(
        *SERIES_KEYS,
        "obs_date",
        year("obs_date").alias("obs_year"),
        julian_day("obs_date").alias("jdn"),
        ((col("tmin") + col("tmax")) / 2).alias("tavg"),
        *extra_cols,
    )


def clean(raw: DataFrame) -> DataFrame:
    """Convert the valid readings to observations, without deduplicating."""
    return to_observations(get_valid_readings(raw))


def count_validation_results(raw: DataFrame) -> DataFrame:
    """Count each distinct rejected row and each station's valid rows, as ``copies``.

    This captures everything an audit needs in one pass, without storing the valid rows again.
    """
    is_valid = isnull("reason")
    return (
        validate_with_original(raw)
        .withColumn("station", nullif("station", lit("")))
        .groupBy(
            "station",
            "reason",
            (is_valid & (col("tmin") > col("tmax"))).alias("is_inverted"),
            when(~is_valid, col("original")).alias("original"),
        )
        .agg(count("*").alias("copies"))
    )


def get_rejected_rows(validation_counts: DataFrame) -> DataFrame:
    """Expand :func:`count_validation_results` output into raw rejected rows with a ``reason``."""
    rejected = validation_counts.filter(isnotnull("reason"))
    return explode_range(rejected, "copy", lit(1), col("copies")).select(
        "original.*", "reason"
    )


def audit(validation_counts: DataFrame) -> DataFrame:
    """Summarise :func:`count_validation_results` by station; rows without one form one group."""
    reason = col("reason")
    conditions = {name: reason == name for name in REJECTION_REASONS}
    conditions |= {"clean_count": reason.isNull(), "inverted_count": col("is_inverted")}
    return validation_counts.groupBy("station").agg(
        F.sum("copies").alias("row_count"),
        *(
            F.sum(when(conditions[name], col("copies")).otherwise(0)).alias(name)
            for name in conditions
        ),
    )


def latest(typed: DataFrame) -> DataFrame:
    """Return the most recently loaded reading for each station and day.

    Ties are broken by the reading's values, so load order and duplicates do not affect the result.
    """
    latest_record = F.max(struct("loaded_at", "tmax", "tmin", "station_name"))
    fields = ("station_name", "tmax", "tmin", "loaded_at")
    return typed.groupBy("station", "obs_date").agg(
        *(latest_record[name].alias(name) for name in fields)
    )
