"""Aggregations of hourly ``rentals``, with a count ``cnt`` per date ``dteday`` and hour ``hr``."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc_nulls_last,
    first,
    last_day,
    lit,
    min_by,
    struct,
    trunc,
    try_divide,
    unix_date,
    year,
    zeroifnull,
)

from tallymark.operators.layout import prevent_pushdown, sort_small_report
from tallymark.operators.ranking import top_k
from tallymark.operators.stats import slope, union_by_name


def in_month(month: str) -> Column:
    """Match ``dteday`` to a ``yyyy-MM`` month, using a date range to allow predicate pushdown."""
    month_start = lit(dt.datetime.strptime(month, "%Y-%m").date().isoformat()).cast(
        "date"
    )
    return col("dteday").between(month_start, last_day(month_start))


def compute_hourly_means(rentals: DataFrame) -> DataFrame:
    """Compute mean rentals for each hour of the day, with row and non-null value counts."""
    return rentals.groupBy("hr").agg(
        count("*").alias("row_count"),
        count("cnt").alias("value_count"),
        avg("cnt").alias("mean_cnt"),
    )


def get_busiest_hours(
    hourly_means: DataFrame, k: int = 5, *group_cols: str
) -> DataFrame:
    """Return the ``k`` hours with the highest ``mean_cnt``, breaking ties by earliest hour."""
    return top_k(
        hourly_means, k, [desc_nulls_last("mean_cnt"), asc_nulls_last("hr")], group_cols
    )


def compute_daily_totals(rentals: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the row count and total rentals for each day, optionally by ``group_cols``."""
    return (
        rentals.dropna(subset="dteday")
        .groupBy(*group_cols, "dteday")
        .agg(count("*").alias("row_count"), F.sum("cnt").alias("total_cnt"))
    )


def mean_daily_total(rentals: DataFrame, month: str) -> DataFrame:
    """Compute the mean daily total for ``month``, ignoring days with a null total."""
    daily_totals = compute_daily_totals(rentals.filter(in_month(month)))
    return daily_totals.agg(avg("total_cnt").alias("mean_daily_total"))


def build_report(rentals: DataFrame, month: str, k: int = 5) -> DataFrame:
    """Report the row count, hourly mean, mean daily total and busiest hours, one ``metric`` per row.

    Pre-aggregating by day and hour lets all four metrics share a single scan.
    """
    hourly_totals = prevent_pushdown(
        rentals.groupBy("dteday", "hr").agg(
            count("*").alias("rows"),
            count("cnt").alias("values"),
            F.sum("cnt").alias("cnt"),
        )
    )
    mean = try_divide(F.sum("cnt"), F.sum("values"))
    overall = hourly_totals.agg(
        zeroifnull(F.sum("rows")).alias("row_count"), mean.alias("mean_hourly")
    )
    top_hours = get_busiest_hours(
        hourly_totals.groupBy("hr").agg(mean.alias("mean_cnt")), k
    )
    report = union_by_name(
        overall.unpivot([], None, "metric", "amount"),
        mean_daily_total(hourly_totals, month).unpivot([], None, "metric", "amount"),
        top_hours.withColumn("metric", lit("top_hour")).withColumnRenamed(
            "mean_cnt", "amount"
        ),
    ).select("metric", zeroifnull("place").alias("place"), "hr", "amount")
    return sort_small_report(report, "place", "metric")


def summarise_by_month(rentals: DataFrame) -> DataFrame:
    """Compute each month's mean daily total, busiest day and year-over-year change."""
    day, total = col("dteday"), col("total_cnt")
    monthly_stats = (
        compute_daily_totals(rentals.dropna(subset="cnt"))
        .groupBy(trunc(day, "month").alias("month_start"))
        .agg(
            count("*").alias("day_count"),
            avg(total).alias("mean_daily_total"),
            min_by(day, struct(-total, day)).alias("busiest_day"),
            F.max(total).alias("busiest_total"),
        )
    )
    month_window = Window.partitionBy(F.month("month_start")).orderBy(
        year("month_start")
    )
    prior_year_mean = first("mean_daily_total").over(month_window.rangeBetween(-1, -1))
    return monthly_stats.withColumn(
        "yearly_change", col("mean_daily_total") - prior_year_mean
    )


def get_site_peak_hours(rentals: DataFrame, k: int = 5) -> DataFrame:
    """Return each site's ``k`` busiest hours, separately for working and non-working days."""
    group_cols = ["site_id", "working_day", "hr"]
    hourly_means = (
        rentals.dropna(subset=[*group_cols, "cnt"])
        .groupBy(*group_cols)
        .agg(avg("cnt").alias("mean_cnt"))
    )
    return get_busiest_hours(hourly_means, k, "site_id", "working_day")


def compute_site_trends(rentals: DataFrame) -> DataFrame:
    """Fit a linear trend (rentals per day) to the daily totals of sites with at least two days."""
    total = col("total_cnt")
    return (
        compute_daily_totals(rentals.dropna(subset=["site_id", "cnt"]), "site_id")
        .groupBy("site_id")
        .agg(
            count("*").alias("day_count"),
            avg(total).alias("mean_daily_total"),
            slope(total, unix_date("dteday")).alias("slope"),
        )
        .filter(col("day_count") > 1)
    )
