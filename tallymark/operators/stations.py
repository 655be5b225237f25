"""Summary statistics and models for each station's time series of clean ``observations``."""

import math
from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    concat,
    cos,
    count,
    count_if,
    covar_pop,
    date_add,
    explode,
    expr,
    flatten,
    getbit,
    greatest,
    lag,
    lit,
    month,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sin,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tallymark.operators.readings import SERIES_KEYS
from tallymark.operators.skew import lookup_join
from tallymark.operators.stats import five_number_summary, union_by_name
from tallymark.operators.trends import compute_yearly_means
from tallymark.settings import get_parallelism
from tallymark.sources.scratch import snapshot

JULIAN_DAY_OF_2000 = 2451545
DAYS_PER_YEAR = 365.25

# Below this fraction of the total variance, the residual variance is lost to rounding error.
_NEARLY_EXACT = 1e-4


def compute_coverage(observations: DataFrame) -> DataFrame:
    """Compute each series' completeness: observed days, longest gap and longest consecutive run.

    Observed days are packed into 64-day bitmaps before the shuffle, so the data sorted per series
    is bounded by its date range, regardless of the number of readings.
    """
    blocks = observations.groupBy(
        *SERIES_KEYS, shiftright("jdn", 6).alias("block")
    ).agg(
        count("*").alias("readings"),
        bit_or(expr("shiftleft(1L, jdn % 64)")).alias("days"),
    )
    # Within a block, only the days that start or end a run need rows.
    day_mask = col("days")
    day = col("day")
    gap = col("gap")
    start_mask = day_mask.bitwiseAND(bitwise_not(shiftleft(day_mask, 1)))
    end_mask = day_mask.bitwiseAND(bitwise_not(shiftrightunsigned(day_mask, 1)))

    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("day")
    missing_days = getbit(start_mask, "bit") * (day - lag(day).over(series_window) - 1)
    run_start = F.max(when(~gap.eqNullSafe(0), day)).over(series_window)
    is_first_in_block = ~lag("block").over(series_window).eqNullSafe(col("block"))
    day_count = F.sum(when(col("opens_block"), bit_count(day_mask)))
    first_date, last_date = (
        date_add(lit(date(2000, 1, 1)), agg_fn(day)) for agg_fn in (F.min, F.max)
    )
    return (
        blocks.repartition(get_parallelism(observations.sparkSession), *SERIES_KEYS)
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(getbit(start_mask.bitwiseOR(end_mask), "bit") == 1)
        .withColumn("day", 64 * col("block") + col("bit") - JULIAN_DAY_OF_2000)
        .withColumns({"gap": missing_days, "opens_block": is_first_in_block})
        .withColumn("run", day - run_start + 1)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum(when(col("opens_block"), col("readings"))).alias("reading_count"),
            day_count.alias("day_count"),
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            (day_count / (F.max(day) - F.min(day) + 1)).alias("coverage"),
            zeroifnull(F.max(gap)).alias("longest_gap"),
            F.max("run").alias("longest_run"),
        )
    )


def compute_monthly_quartiles(observations: DataFrame) -> DataFrame:
    """Compute the five-number summary for each series and calendar month, across all years."""
    return observations.groupBy(*SERIES_KEYS, month("obs_date").alias("obs_month")).agg(
        count("*").alias("reading_count"), *five_number_summary("tavg", "_tavg")
    )


def compute_theil_sen_slopes(observations: DataFrame) -> DataFrame:
    """Compute the Theil-Sen slope of each series' yearly means, in Fahrenheit per year.

    This is the median of the pairwise slopes, which is robust to a few outlier years. Each series
    is first aggregated to yearly means, so the collected list is bounded by the number of years.
    """
    series = (
        compute_yearly_means(observations)
        .repartition(get_parallelism(observations.sparkSession), *SERIES_KEYS)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("year_count"),
            collect_list(struct("obs_year", "mean_tavg")).alias("years"),
        )
        .filter(col("year_count") > 1)
    )

    def compute_pairwise_slopes(point: Column, index: Column) -> Column:
        def compute_slope(other: Column) -> Column:
            return (point["mean_tavg"] - other["mean_tavg"]) / (
                point["obs_year"] - other["obs_year"]
            )

        return transform(F.slice("years", 1, index), compute_slope)

    slopes = col("slopes")
    lower, upper = (slopes[shiftright(size(slopes) - offset, 1)] for offset in (1, 0))
    with_slopes = series.withColumn(
        "slopes", sort_array(flatten(transform("years", compute_pairwise_slopes)))
    )
    return with_slopes.select(
        *SERIES_KEYS, "year_count", ((lower + upper) / 2).alias("slope_per_year")
    )


def fit_seasonal_model(observations: DataFrame) -> DataFrame:
    """Fit tavg = intercept + trend * t + annual sine and cosine terms, with t in years since 2000.

    Only series that cover all twelve months and at least two calendar years are fitted. One pass
    computes the means and covariances used to solve each series' normal equations. The ``rmse`` is
    derived from the same moments, except for near-exact fits, whose residuals are aggregated in a
    second pass.
    """
    t = (col("jdn") - JULIAN_DAY_OF_2000) / DAYS_PER_YEAR
    terms = {
        "trend_per_year": t,
        "sin_coef": sin(math.tau * t),
        "cos_coef": cos(math.tau * t),
    }
    variables = [*terms, "tavg"]
    moments = (
        observations.withColumns(terms)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("reading_count"),
            bit_count(bit_or(expr("shiftleft(1, month(obs_date))"))).alias("months"),
            (F.min("obs_year") < F.max("obs_year")).alias("several_years"),
            *(avg(name).alias(f"mean_{name}") for name in variables),
            *(
                covar_pop(a, b).alias(_covariance_column_name(a, b))
                for a, b in combinations_with_replacement(variables, 2)
            ),
        )
        .filter((col("months") == 12) & col("several_years"))
    )

    def compute_determinant(columns: Sequence[str]) -> Column:
        return _determinant(
            [[col(_covariance_column_name(a, b)) for b in columns] for a in terms]
        )

    # Cramer's rule: replace each term's matrix column with the response covariances.
    coefficients = moments.withColumns(
        {
            term: try_divide(
                compute_determinant(
                    ["tavg" if name == term else name for name in terms]
                ),
                compute_determinant(list(terms)),
            )
            for term in terms
        }
    )
    intercept = col("mean_tavg") - sum(
        col(term) * col(f"mean_{term}") for term in terms
    )
    explained_var = sum(
        col(term) * col(_covariance_column_name(term, "tavg")) for term in terms
    )
    total_var = col(_covariance_column_name("tavg", "tavg"))
    residual_var = greatest(total_var - explained_var, lit(0.0))
    is_exact = col("is_exact")
    fits = snapshot(
        coefficients.select(
            *SERIES_KEYS,
            "reading_count",
            intercept.alias("intercept"),
            *terms,
            sqrt(residual_var).alias("rmse"),
            (residual_var < _NEARLY_EXACT * total_var).alias("is_exact"),
        ),
        exact=count_if(is_exact),
        size=F.sum(when(is_exact, octet_length(concat(*SERIES_KEYS)) + 32)),
    )
    inexact_fits = fits.df.filter(~is_exact).drop("is_exact")
    if not fits.metrics["exact"]:
        return inexact_fits

    join_key = struct(*SERIES_KEYS).alias("series")
    model_cols = ("reading_count", "intercept", *terms)
    residual = (
        col("tavg") - col("intercept") - sum(col(name) * terms[name] for name in terms)
    )
    readings = observations.select(join_key, "jdn", "tavg")
    exact_fits = fits.df.filter(is_exact).select(join_key, *model_cols)
    key_bytes = fits.metrics["size"]
    joined = lookup_join(
        readings, exact_fits, "series", fits.metrics["exact"], payload_bytes=key_bytes
    )
    rescored_fits = joined.groupBy("series", *model_cols).agg(
        sqrt(avg(residual * residual)).alias("rmse")
    )
    return union_by_name(
        inexact_fits, rescored_fits.select("series.*", *model_cols, "rmse")
    )


def _covariance_column_name(a: str, b: str) -> str:
    return "_by_".join(sorted((a, b)))


def _determinant(matrix: list[list[Column]]) -> Column:
    """Compute the determinant of a 3x3 matrix."""
    top, middle, bottom = matrix
    return sum(
        top[i] * (middle[i - 2] * bottom[i - 1] - middle[i - 1] * bottom[i - 2])
        for i in range(3)
    )
