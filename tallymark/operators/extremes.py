"""Detect temperature outliers (faulty readings) and warm spells in cleaned ``observations``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    dayofmonth,
    flatten,
    get,
    inline,
    median,
    octet_length,
    posexplode,
    row_number,
    session_window,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.operators.ranking import compute_exact_medians
from tallymark.operators.readings import SERIES_KEYS
from tallymark.operators.skew import lookup_join
from tallymark.operators.stats import union_by_name
from tallymark.settings import HOT_KEY_ROWS
from tallymark.sources.scratch import Snapshot, snapshot

# The third quartile of the normal distribution, which makes a score comparable to a z-score.
_NORMAL_QUARTILE = 0.6745
# Temperature differences below this are treated as floating-point error.
_EPSILON = 1e-9
# Days packed into one shuffle row. Kept small because days without readings also use memory.
_BLOCK_DAYS = 4


def screen(
    observations: DataFrame, max_score: float = 3.5, min_readings: int = 10
) -> DataFrame:
    """Add each reading's modified z-score (Iglewicz and Hoaglin 1993), and flag ``is_outlier``.

    The ``score`` is the distance from ``median_tavg``, the exact median of the series in that
    calendar month, in units of the median absolute deviation ``mad``. A month with fewer than
    ``min_readings``, or with zero MAD, has no outliers. Normal-sized groups use window functions
    with a single shuffle; hot keys are pre-aggregated so that no task has to hold a whole group.
    """
    group_key = struct(*SERIES_KEYS, F.month("obs_date").alias("month"))
    keyed = snapshot(observations).df.withColumn("group", group_key)
    is_hot_key = col("count") > HOT_KEY_ROWS.get(observations.sparkSession)
    hot_keys = _snapshot_group_stats(
        keyed.groupBy("group").count().filter(is_hot_key).select("group")
    )
    with_stats = _add_mad_with_windows(
        _join_group_stats(keyed, hot_keys, "anti").drop("group")
    )
    if hot_keys.count:
        with_stats = union_by_name(
            with_stats, _add_mad_from_counts(_join_group_stats(keyed, hot_keys, "semi"))
        )

    deviation = col("tavg") - col("median_tavg")
    can_score = (col("readings") >= min_readings) & (col("mad") > _EPSILON)
    score = when(can_score, _NORMAL_QUARTILE * deviation / col("mad"))
    return with_stats.select(
        *observations.columns,
        "median_tavg",
        "mad",
        score.alias("score"),
        (can_score & (F.abs(score) > max_score)).alias("is_outlier"),
    )


def _add_mad_with_windows(observations: DataFrame) -> DataFrame:
    """Add ``readings``, ``median_tavg`` and ``mad`` for groups that fit in a single task."""
    # Station codes share prefixes, so a leading hash makes the sort much cheaper.
    month = F.month("obs_date")
    keyed = observations.withColumns(
        {"_hash": xxhash64(*SERIES_KEYS, month), "_month": month}
    )
    window = Window.partitionBy("_hash", *SERIES_KEYS, "_month")
    stats = {
        "readings": count("*").over(window),
        "median_tavg": median("tavg").over(window),
    }
    mad = median(F.abs(col("tavg") - col("median_tavg"))).over(window)
    return keyed.withColumns(stats).withColumn("mad", mad)


def _add_mad_from_counts(keyed: DataFrame) -> DataFrame:
    """Like :func:`_add_mad_with_windows`, but use value counts to handle groups of any size."""
    counts = snapshot(keyed.groupBy("group", "tavg").agg(count("*").alias("n"))).df
    medians = compute_exact_medians(counts, "tavg", ["group"]).toDF(
        "group", "median_tavg", "readings"
    )
    group_cols = ["group", "median_tavg"]
    deviations = (
        _join_group_stats(counts, _snapshot_group_stats(medians))
        .groupBy(
            *group_cols, F.abs(col("tavg") - col("median_tavg")).alias("deviation")
        )
        .agg(F.sum("n").alias("n"))
    )
    stats = compute_exact_medians(deviations, "deviation", group_cols).toDF(
        *group_cols, "mad", "readings"
    )
    return _join_group_stats(keyed, _snapshot_group_stats(stats))


def _snapshot_group_stats(stats: DataFrame) -> Snapshot:
    size_bytes = F.sum(sum(octet_length(f"group.{name}") for name in SERIES_KEYS) + 48)
    return snapshot(stats, size=zeroifnull(size_bytes))


def _join_group_stats(df: DataFrame, stats: Snapshot, how: str = "inner") -> DataFrame:
    return lookup_join(df, stats.df, "group", stats.count, how, stats.metrics["size"])


def find_warm_spells(observations: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive warm days in each series.

    A day is warm if its mean exceeds the 90th percentile of the series' days in that calendar
    month. Each series is first aggregated to daily means, so the data a task collects and sorts
    for it is bounded by the number of days.
    """
    threshold = get("ranked", ceil(9 * size("ranked") / 10).cast("int") - 1)
    daily_means = (
        _compute_daily_means(observations)
        .groupBy(*SERIES_KEYS, F.month("first_date"))
        .agg(collect_list(struct("first_date", "means")).alias("blocks"))
        .withColumn("ranked", sort_array(array_compact(flatten("blocks.means"))))
        .withColumn("threshold", threshold)
        .select(*SERIES_KEYS, "threshold", inline("blocks"))
        .select("*", posexplode("means").alias("place", "tavg"))
        .withColumn("obs_date", date_add("first_date", "place"))
    )
    by_date = Window.partitionBy(*SERIES_KEYS).orderBy("obs_date")
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    run_id = unix_date("obs_date") - row_number().over(by_date)
    return (
        daily_means.withColumn("excess", col("tavg") - col("threshold"))
        .filter(col("excess") > _EPSILON)
        .withColumn("run", run_id)
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            F.max("tavg").alias("peak_tavg"),
            F.sum("excess").alias("excess"),
        )
        .filter(col("day_count") >= min_days)
        .drop("run")
    )


def _compute_daily_means(observations: DataFrame) -> DataFrame:
    """Compute daily ``means``, packed into blocks of consecutive days starting at ``first_date``.

    Blocks never span months, and days without readings are null. Map-side aggregation means each
    task shuffles the series' code and name once per block. The result is partitioned by series.
    """
    day_offset, tavg = col("place"), col("tavg")
    means = array(*(avg(when(day_offset == i, tavg)) for i in range(_BLOCK_DAYS)))
    # Each block is its own session window. Unlike a regular grouping key, a session window is not
    # part of the partitioning, so later per-series steps avoid a second shuffle.
    block_window = session_window("block_start", "1 microsecond")
    return (
        observations.withColumn("place", (dayofmonth("obs_date") - 1) % _BLOCK_DAYS)
        .withColumn(
            "block_start", date_sub("obs_date", day_offset).cast("timestamp_ntz")
        )
        .groupBy(*SERIES_KEYS, block_window)
        .agg(means.alias("means"))
        .select(
            *SERIES_KEYS,
            col("session_window.start").cast("date").alias("first_date"),
            "means",
        )
    )
