"""Warming metrics over cleaned ``observations``: linear trends and deltas between periods.

Every metric supports partial aggregation, so a task shuffles one row per series (and period), and
a skewed station with a third of all readings is no slower than any other.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    first,
    isnotnull,
    left,
    lit,
    ltrim,
    month,
    unix_date,
    when,
    zeroifnull,
)

from tallymark.operators.layout import prevent_pushdown, sort_small_report
from tallymark.operators.ranking import add_running_totals, top_k
from tallymark.operators.readings import SERIES_KEYS
from tallymark.operators.stats import (
    FIVE_NUMBER_QUANTILES,
    five_number_summary,
    positive_fraction,
    slope,
    union_by_name,
)

CELSIUS_PER_FAHRENHEIT = 5 / 9
DAYS_PER_CENTURY = 36525


class Period(NamedTuple):
    """A labelled, inclusive range of calendar years."""

    label: str
    first_year: int
    last_year: int

    @classmethod
    def decade(cls, first_year: int) -> "Period":
        return cls(f"{first_year}s", first_year, first_year + 9)

    def holds(self) -> Column:
        """Return a predicate that matches observations within the period."""
        return col("obs_year").between(self.first_year, self.last_year)

    def may_hold(self) -> Column:
        """Return a cheap pre-filter on the raw date string, to avoid parsing other years' rows."""
        year = left(ltrim("obs_date"), lit(4))
        return year.between(f"{self.first_year:04d}", f"{self.last_year:04d}")


EARLY = Period.decade(1910)
LATE = Period.decade(2010)


def summarise_series(
    observations: DataFrame, early: Period = EARLY, late: Period = LATE
) -> DataFrame:
    """Compute each series' slope ``beta``, period means and ``delta_c``; null where undefined."""
    means = [avg(when(period.holds(), col("tavg"))) for period in (early, late)]
    return observations.groupBy(*SERIES_KEYS).agg(
        *_trend_aggregates(),
        means[0].alias("mean_early"),
        means[1].alias("mean_late"),
        ((means[1] - means[0]) * CELSIUS_PER_FAHRENHEIT).alias("delta_c"),
    )


def compute_slopes(observations: DataFrame) -> DataFrame:
    """Compute the slope ``beta``, in Fahrenheit per day, of each series with at least two dates."""
    return (
        observations.groupBy(*SERIES_KEYS)
        .agg(*_trend_aggregates())
        .filter(isnotnull("beta"))
    )


def label_periods(observations: DataFrame, *periods: Period) -> DataFrame:
    """Label each observation with its first matching period, dropping unmatched rows."""
    label = coalesce(*(when(period.holds(), period.label) for period in periods))
    return observations.withColumn("period", label).filter(isnotnull("period"))


def compute_period_means(observations: DataFrame, *periods: Period) -> DataFrame:
    """Compute the mean temperature of each series in each of ``periods``."""
    return _compute_means(label_periods(observations, *periods), "period")


def compute_period_delta(
    observations: DataFrame, early: Period = EARLY, late: Period = LATE
) -> DataFrame:
    """Compute the change in Celsius from ``early`` to ``late`` for series with data in both."""
    summary = summarise_series(
        observations.filter(early.holds() | late.holds()), early, late
    )
    return summary.filter(isnotnull("delta_c")).drop("reading_count", "beta")


def compare_trend_and_delta(summary: DataFrame) -> DataFrame:
    """Compare each series' trend per century with its period delta, both in Celsius."""
    trend = col("beta") * DAYS_PER_CENTURY * CELSIUS_PER_FAHRENHEIT
    delta = col("delta_c")
    return summary.filter(delta.isNotNull()).select(
        *SERIES_KEYS,
        trend.alias("trend_c"),
        delta,
        (trend - delta).alias("gap_c"),
        ((trend > 0) == (delta > 0)).alias("agree"),
    )


def compute_decade_changes(observations: DataFrame) -> DataFrame:
    """Compute each series' mean per decade and its change in Celsius from the previous decade."""
    year = col("obs_year")
    decade_means = _compute_means(
        observations.withColumn("decade", year - year % 10), "decade"
    )
    prev_decade_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy("decade").rangeBetween(-10, -10)
    )
    change = col("mean_tavg") - first("mean_tavg").over(prev_decade_window)
    return decade_means.withColumn("change_c", change * CELSIUS_PER_FAHRENHEIT)


def compute_yearly_means(observations: DataFrame) -> DataFrame:
    """Compute the mean temperature of each series in each year."""
    return _compute_means(observations, "obs_year")


def compute_yearly_anomaly(observations: DataFrame) -> DataFrame:
    """Compute the mean yearly anomaly across series, each relative to its own monthly baseline."""
    monthly_means = _compute_means(
        observations.withColumn("month", month("obs_date")), "obs_year", "month"
    )
    weight = col("reading_count")
    mean = col("mean_tavg")
    month_window = Window.partitionBy(*SERIES_KEYS, "month")
    baseline = F.sum(mean * weight).over(month_window) / F.sum(weight).over(
        month_window
    )
    return (
        # Each series has only one row per month here, and the next two steps reuse this shuffle.
        monthly_means.repartition(*SERIES_KEYS)
        .withColumn("departure", mean - baseline)
        .groupBy(*SERIES_KEYS, "obs_year")
        .agg((F.sum(col("departure") * weight) / F.sum(weight)).alias("anomaly"))
        .groupBy("obs_year")
        .agg(
            F.count("*").alias("series_count"),
            (avg("anomaly") * CELSIUS_PER_FAHRENHEIT).alias("anomaly_c"),
        )
    )


def get_top_series(summary: DataFrame, value_col: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` series by signed ``value_col``, breaking ties by ascending station."""
    return top_k(
        summary.filter(isnotnull(value_col)), k, [desc(value_col), *SERIES_KEYS]
    )


def compute_distribution(summary: DataFrame, value_col: str) -> DataFrame:
    """Compute the count, positive fraction and five-number summary of ``value_col``."""
    return summary.agg(
        F.count(value_col).alias("count"),
        positive_fraction(col(value_col)).alias("positive_fraction"),
        *five_number_summary(value_col),
    )


def compute_exact_distribution(summary: DataFrame, value_col: str) -> DataFrame:
    """Like :func:`compute_distribution`, but with exact quartiles. Requires a distributed sort."""
    values = summary.filter(isnotnull(value_col)).select(*SERIES_KEYS, value_col)
    ranked = add_running_totals(values, [value_col, *SERIES_KEYS], place=lit(1))
    count = ranked.agg(F.count("*")).scalar()
    quantile_flags = {
        name: col("place") >= q * count for name, q in FIVE_NUMBER_QUANTILES.items()
    }
    return ranked.withColumns(quantile_flags).agg(
        F.count("*").alias("count"),
        positive_fraction(col(value_col)).alias("positive_fraction"),
        *(
            F.min(when(col(name), col(value_col))).alias(name)
            for name in FIVE_NUMBER_QUANTILES
        ),
    )


def report(summary: DataFrame, k: int = 5) -> DataFrame:
    """Report the record count, plus the top ``k`` and distribution of slopes and period deltas.

    Quartiles are approximate and go in ``approx_amount``; all other statistics go in ``amount``.
    """
    summary = prevent_pushdown(summary)

    def unpivot_stats(measure: str, stats: DataFrame) -> DataFrame:
        return stats.unpivot([], None, "statistic", "figure").withColumn(
            "measure", lit(measure)
        )

    def get_top_rows(measure: str, value_col: str) -> DataFrame:
        report_cols = {
            "measure": lit(measure),
            "statistic": lit("top"),
            "figure": col(value_col),
        }
        return get_top_series(
            summary.select(*SERIES_KEYS, value_col), value_col, k
        ).withColumns(report_cols)

    rows = union_by_name(
        unpivot_stats(
            "records", summary.agg(zeroifnull(F.sum("reading_count")).alias("count"))
        ),
        unpivot_stats("slope", compute_distribution(summary, "beta")),
        get_top_rows("slope", "beta"),
        unpivot_stats("delta", compute_distribution(summary, "delta_c").fillna(0)),
        get_top_rows("delta", "delta_c"),
    )
    is_approximate = col("statistic").isin("q1", "median", "q3")
    return sort_small_report(rows, "measure", "place", "statistic").select(
        "measure",
        "statistic",
        zeroifnull("place").alias("place"),
        *SERIES_KEYS,
        when(~is_approximate, col("figure")).alias("amount"),
        when(is_approximate, col("figure")).alias("approx_amount"),
    )


def _trend_aggregates() -> list[Column]:
    # Epoch days give the same slope as Julian days, and the smaller values lose less precision.
    beta = slope(col("tavg"), unix_date("obs_date"))
    return [F.count("*").alias("reading_count"), beta.alias("beta")]


def _compute_means(observations: DataFrame, *group_cols: str) -> DataFrame:
    return observations.groupBy(*SERIES_KEYS, *group_cols).agg(
        F.count("*").alias("reading_count"), avg("tavg").alias("mean_tavg")
    )
