"""Parse planet CSV lines by field position and aggregate mineral value by star system."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    get,
    grouping_id,
    isnull,
    when,
)

from tallymark.functions.parsing import csv_fields, int64, unquote
from tallymark.operators.layout import prevent_pushdown
from tallymark.operators.ranking import top_k

# File format: header prefix, field positions, and the star name used in single-star constellations.
HEADER_PREFIX = "Constellation,Star,Planet"
FIELD_POSITIONS = {"constellation": 0, "star": 1, "planet": 2, "value_text": 5}
LONE_STAR = "Prime"

TYPED_COLUMNS = ("constellation", "star", "planet", "star_system", "mineral_value")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into a ``status`` and typed fields, which are null unless ``ok``.

    The other statuses are ``header``, ``short`` (too few fields) and ``bad_value``. The system name
    is the star plus the constellation, or just the constellation if the star is ``LONE_STAR``.
    """
    star_system = concat_ws(
        " ", when(col("star") != LONE_STAR, col("star")), "constellation"
    )
    status = (
        when(col("raw_line").startswith(HEADER_PREFIX), "header")
        .when(isnull("value_text"), "short")
        .when(isnull("mineral_value"), "bad_value")
        .otherwise("ok")
    )
    parsed = (
        lines.withColumn("fields", csv_fields("raw_line"))
        .withColumns(
            {name: unquote(get("fields", pos)) for name, pos in FIELD_POSITIONS.items()}
        )
        .withColumns(
            {"star_system": star_system, "mineral_value": int64(col("value_text"))}
        )
        .withColumn("status", status)
    )
    typed_cols = (when(is_valid(), col(name)).alias(name) for name in TYPED_COLUMNS)
    return prevent_pushdown(parsed.select(*lines.columns, "status", *typed_cols))


def is_valid() -> Column:
    """Return a predicate matching parsed lines that are valid planet records."""
    return col("status") == "ok"


def is_malformed() -> Column:
    """Return a predicate matching parsed lines that are neither valid records nor headers."""
    return ~col("status").isin("ok", "header")


def compute_system_totals(records: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the ``total_value`` of each ``star_system``, optionally by ``group_cols``."""
    return (
        records.filter(is_valid())
        .groupBy(*group_cols, "star_system")
        .agg(_total_value("mineral_value"))
    )


def aggregate_totals_and_errors(records: DataFrame) -> DataFrame:
    """Like :func:`compute_system_totals`, plus one row per ``fault``; ``n`` is the line count."""
    grouped = records.filter(col("status") != "header").groupBy("star_system", "fault")
    return grouped.agg(_total_value("mineral_value"), count("*").alias("n"))


def compute_control_totals(planets: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the ``system_count`` and ``total_value`` of typed records to reconcile a load."""
    systems = planets.groupBy(*group_cols, "star_system").agg(
        _overflow_safe_sum("mineral_value").alias("value")
    )
    return systems.groupBy(*group_cols).agg(
        count("*").alias("system_count"), _total_value("value")
    )


def get_top_systems(totals: DataFrame, k: int = 10, *group_cols: str) -> DataFrame:
    """Return the ``k`` most valuable systems, breaking ties by name in descending order."""
    return top_k(totals, k, [desc("total_value"), desc("star_system")], group_cols)


def rollup_by_constellation(records: DataFrame) -> DataFrame:
    """Roll up planet count, total value and maximum value by star, by constellation and overall."""
    # Pre-aggregate by star so the rollup does not triple every input row.
    star_totals = (
        records.filter(is_valid())
        .groupBy("constellation", "star")
        .agg(
            count("*").alias("planets"),
            _overflow_safe_sum("mineral_value").alias("value"),
            F.max("mineral_value").alias("highest"),
        )
    )
    level = grouping_id()
    grain = when(level == 0, "star").when(level == 1, "constellation").otherwise("all")
    rolled_up = star_totals.rollup("constellation", "star").agg(
        grain.alias("grain"),
        F.sum("planets").alias("planet_count"),
        _total_value("value"),
        F.max("highest").alias("max_value"),
    )
    return rolled_up.select("grain", *rolled_up.drop("grain").columns)


def _overflow_safe_sum(value_col: str) -> Column:
    """Sum as a decimal to avoid intermediate overflow, whatever the order of the signed values."""
    return F.sum(col(value_col).cast("decimal(38,0)"))


def _total_value(value_col: str) -> Column:
    return _overflow_safe_sum(value_col).cast("long").alias("total_value")
