"""Results maintained incrementally from a streaming DataFrame, independent of its source.

Each function writes under ``out_dir`` and returns the stored result. It processes all available
input and stops, unless ``every`` sets a trigger interval, such as ``"1 minute"``, to keep running.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    when,
)

from tallymark.functions.murmur import Seed
from tallymark.operators import (
    hyperloglog,
    planets,
    readings,
    trends,
    word_sketches,
    words,
)
from tallymark.operators.graph import adjacency, degrees
from tallymark.operators.layout import thin_copies
from tallymark.operators.stats import union_by_name
from tallymark.sources.faults import with_parse_error
from tallymark.sources.sinks import mark_rejected
from tallymark.streaming.runner import StreamJob


def word_counts(
    files_df: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain the word ``counts`` table and publish its ``checksum`` and ``top_words``.

    Publishing scans the full table, so a run that drains a backlog publishes once, at the end.
    """
    job = StreamJob(files_df.sparkSession, out_dir)

    def publish(counts_df: DataFrame) -> None:
        job.store("checksum", words.checksum(counts_df))
        job.store("top_words", words.top_words(counts_df))

    counts_df = words.count_words(words.filter_text_files(files_df))
    table = job.keep_current("counts", counts_df, ["word"], publish if every else None)
    job.run(every)
    publish(table.read())
    return table.read()


def hll_registers(
    files_df: DataFrame, seed: Seed, m: int, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain HyperLogLog ``registers`` (at most ``m`` state rows) and publish the ``estimate``."""
    job = StreamJob(files_df.sparkSession, out_dir)
    registers_df = hyperloglog.build_registers(
        words.tokenize(words.filter_text_files(files_df)), "word", [seed], [m]
    )

    def publish_estimate(stored_df: DataFrame) -> None:
        job.store("estimate", hyperloglog.estimate_single_sketch(stored_df, seed, m))

    table = job.publish("registers", registers_df, hyperloglog.filled, publish_estimate)
    job.run(every)
    return table.read()


def daily_distinct_words(
    files_df: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain word counts and distinct-word estimates in ``days``, using one sketch per day."""
    job = StreamJob(files_df.sparkSession, out_dir)
    daily_df = word_sketches.sketch_words(
        words.filter_text_files(files_df), "file_day"
    ).select(
        "file_day",
        "word_count",
        word_sketches.estimate("sketch").alias("distinct_estimate"),
    )
    table = job.keep_current(
        "days", daily_df.filter(col("word_count") > 0), ["file_day"]
    )
    job.run(every)
    return table.read()


def follower_counts(
    lines_df: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain follower counts in ``followers`` and write malformed lines to ``rejected``."""
    job = StreamJob(lines_df.sparkSession, out_dir)
    parsed_df = with_parse_error(adjacency.parse_lines(lines_df), ~adjacency.is_valid())
    table = job.keep_tallies(
        "followers", degrees.count_followers(parsed_df, "fault"), "user_id"
    )
    job.run(every)
    return table.read()


def top_star_systems(
    lines_df: DataFrame, k: int, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain all ``totals``, publish the ``top`` after each batch, and store ``rejected`` lines.

    The new top ``k`` is computed from the previous one and the updated totals. An unchanged system
    can only enter it if a top system's total decreases, in which case all totals are reranked.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, not {k}")
    job = StreamJob(lines_df.sparkSession, out_dir)
    top_table = job.table("top", "place int, star_system string, total_value long")

    def publish(updates_df: DataFrame) -> None:
        previous_top_df = top_table.read().select(
            "star_system", col("total_value").alias("before")
        )
        combined_df = (
            union_by_name(updates_df, previous_top_df)
            .groupBy("star_system")
            .max()
            .toDF("system", "now", "before")
        )
        candidates_df = combined_df.select("system", coalesce("now", "before")).toDF(
            *updates_df.columns
        )
        if (
            top_table.folders
            and not combined_df.filter(col("now") < col("before")).isEmpty()
        ):
            candidates_df = totals_table.read()
        top_table.replace(planets.get_top_systems(candidates_df, k))

    aggregate_df = planets.aggregate_totals_and_errors(
        with_parse_error(planets.parse_lines(lines_df), planets.is_malformed())
    )
    totals_table = job.keep_tallies("totals", aggregate_df, "star_system", publish)
    job.run(every)
    return top_table.read()


def reading_ingest(
    raw_df: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Append clean observations and rejected rows to ``readings``, and return a table summary.

    Both go to one table, partitioned by ``rejected``, so each batch is committed atomically.
    """
    job = StreamJob(raw_df.sparkSession, out_dir)
    observations_df = readings.to_observations(
        readings.validate_with_original(raw_df), "reason", "original"
    )
    flagged_df = mark_rejected(observations_df, isnotnull("reason"), "original")
    path = job.append("readings", flagged_df, ["rejected"])
    job.run(every)

    is_valid = ~col("rejected")
    year, tavg = (when(is_valid, col(name)) for name in ("obs_year", "tavg"))
    outcome = when(is_valid, "stored").otherwise("rejected")
    return (
        raw_df.sparkSession.read.schema(flagged_df.schema)
        .parquet(path)
        .groupBy(outcome.alias("outcome"), year.alias("obs_year"))
        .agg(count("*").alias("row_count"), avg(tavg).alias("mean_tavg"))
    )


def trend_slopes(
    raw_df: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain the trend ``slopes`` of all stations, using a few running moments per station."""
    job = StreamJob(raw_df.sparkSession, out_dir)
    table = job.keep_current(
        "slopes", trends.compute_slopes(readings.clean(raw_df)), readings.SERIES_KEYS
    )
    job.run(every)
    return table.read()


def rental_daily_totals(
    rentals_df: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain ``totals`` per site and day, deduplicating records by ``record_id``.

    A record is late if it was reported more than 24 hours after its day ended. Duplicates can
    arrive at any time, so the deduplication state never expires.
    """
    job = StreamJob(rentals_df.sparkSession, out_dir)
    group_keys = ["site_id", "dteday"]
    is_late = col("reported_at") > date_add("dteday", 2).cast("timestamp_ntz")
    totals_df = (
        rentals_df.dropna(subset=group_keys)
        .select("record_id", *group_keys, "cnt", is_late.alias("is_late"))
        .transform(thin_copies)
        .dropDuplicates(["record_id"])
        .groupBy(*group_keys)
        .agg(
            count("*").alias("record_count"),
            F.sum("cnt").alias("total_cnt"),
            count_if("is_late").alias("late_count"),
        )
    )
    table = job.keep_current("totals", totals_df, group_keys)
    job.run(every)
    return table.read()
