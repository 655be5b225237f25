"""Aggregate expressions shared by several analyses. All of them support partial aggregation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    percentile_approx,
    regr_slope,
    shiftright,
    try_divide,
    when,
)

# The maximum relative rank error is 1 / accuracy: half of the 0.001 that the reports guarantee.
QUANTILE_ACCURACY = 2000
FIVE_NUMBER_QUANTILES = {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0}


def slope(y: Column, x: Column) -> Column:
    """Return the least-squares slope of ``y`` on ``x``, or null if ``x`` does not vary.

    The check is explicit because merging partial aggregates can give a constant ``x`` a tiny
    nonzero variance, which would produce a huge slope.
    """
    return when(F.min(x) < F.max(x), regr_slope(y, x))


def quantiles(value_col: Column | str, probabilities: Sequence[float]) -> Column:
    """Return an array of approximate quantiles at ``probabilities``, without interpolation."""
    return percentile_approx(value_col, list(probabilities), QUANTILE_ACCURACY)


def five_number_summary(value_col: Column | str, suffix: str = "") -> list[Column]:
    """Return the exact min/max and approximate quartiles, named as in ``FIVE_NUMBER_QUANTILES``."""
    quartiles = quantiles(value_col, (0.25, 0.5, 0.75))
    agg_exprs = [
        F.min(value_col),
        quartiles[0],
        quartiles[1],
        quartiles[2],
        F.max(value_col),
    ]
    return [
        expr.alias(name + suffix)
        for name, expr in zip(FIVE_NUMBER_QUANTILES, agg_exprs)
    ]


def positive_fraction(value_col: Column) -> Column:
    """Return the fraction of non-null values above 0, or null if there are no non-null values."""
    return try_divide(count_if(value_col > 0), count(value_col))


def pair_count(n: Column) -> Column:
    """Compute n(n-1)/2 as a decimal, so the result stays exact beyond 64 bits."""
    even, odd = n - n % 2, n - 1 + n % 2
    return shiftright(even, 1).cast("decimal(19,0)") * odd.cast("decimal(19,0)")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
