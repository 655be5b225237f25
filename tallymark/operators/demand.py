"""Predict hourly rental demand from site, calendar and weather features.

The model is a Poisson regression. Each site's mean demand is joined from a lookup table and used
as an offset, so the number of coefficients is independent of the number of sites.
"""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    dayofyear,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sin,
    sqrt,
    trunc,
    unix_date,
    weekday,
    when,
)

from tallymark.operators.skew import lookup_join
from tallymark.sources.scratch import snapshot
from tallymark.sources.sinks import write_table

# Physically plausible range of each weather input; out-of-range values are treated as missing.
WEATHER_RANGES = {"temp_c": (-60, 60), "humidity": (0, 100)}

_WEATHER_BIN_WIDTHS = {"temp_c": 4, "humidity": 20}
_NUMERIC_FEATURES = (*WEATHER_RANGES, "day")
_MIN_LEVEL = 1e-3


def get_valid_records(rentals: DataFrame) -> DataFrame:
    """Return deduplicated records with a non-null site, day, hour and count."""
    input_cols = [
        "record_id",
        "site_id",
        "dteday",
        "hr",
        "working_day",
        *WEATHER_RANGES,
        "cnt",
    ]
    return (
        rentals.select(*input_cols)
        .dropna(subset=["site_id", "dteday", "hr", "cnt"])
        .distinct()
    )


def train(records: DataFrame, path: str) -> None:
    """Fit the model and save it under ``path``. ``records`` must be valid and non-empty."""
    numeric_df = _add_numeric_features(records)
    stat_exprs = (
        coalesce(agg_func(name), lit(0.0)).alias(f"{name}_{suffix}")
        for name in _NUMERIC_FEATURES
        for suffix, agg_func in (("low", F.min), ("mean", avg), ("high", F.max))
    )
    write_table(
        numeric_df.agg(avg("cnt").alias("cnt_mean"), *stat_exprs), f"{path}/overall"
    )
    write_table(
        records.groupBy("site_id").agg(avg("cnt").alias("site_mean")), f"{path}/sites"
    )

    features_df, feature_cols = _Context.load(records.sparkSession, path).featured(
        records
    )
    examples = snapshot(_aggregate_examples(features_df, feature_cols))
    regression = GeneralizedLinearRegression(
        family="poisson", offsetCol="log_level", regParam=1e-4, tol=1e-2
    )
    stages = [
        OneHotEncoder(inputCol="slot", outputCol="slots", handleInvalid="keep"),
        VectorAssembler(inputCols=["slots", *feature_cols], outputCol="features"),
        regression,
    ]
    Pipeline(stages=stages).fit(examples.df).save(f"{path}/regression")
    examples.release()


def predict(records: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_cnt`` from the saved model and ``baseline_cnt``, the site's training mean."""
    features_df, _ = _Context.load(records.sparkSession, path).featured(records)
    scored_df = PipelineModel.load(f"{path}/regression").transform(features_df)
    prediction = col("prediction").alias("predicted_cnt")
    return scored_df.select(*records.columns, prediction, "baseline_cnt")


def compute_rmse(predictions: DataFrame) -> DataFrame:
    """Compute the root mean squared error of the model and the baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("cnt"), 2)))

    return predictions.agg(
        count("*").alias("record_count"),
        rmse("predicted_cnt").alias("model_rmse"),
        rmse("baseline_cnt").alias("baseline_rmse"),
    )


@dataclass(frozen=True)
class _Context:
    """Training set statistics used to build features."""

    sites: DataFrame
    site_count: int
    overall: dict[str, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "_Context":
        sites = spark.read.schema("site_id long, site_mean double").parquet(
            f"{path}/sites"
        )
        return cls(
            sites, sites.count(), spark.read.parquet(f"{path}/overall").first().asDict()
        )

    def featured(self, records: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return ``records`` with the model inputs added, and the numeric feature names."""
        temperature, humidity, trend = map(self._scaled, _NUMERIC_FEATURES)
        season_angle = math.tau * dayofyear("dteday") / 365.25
        numeric_features = {
            "warmth": temperature,
            "warmth_squared": temperature * temperature,
            "dampness": humidity,
            "growth": trend,
            "season_sin": sin(season_angle),
            "season_cos": cos(season_angle),
        }
        is_working_day = coalesce("working_day", weekday("dteday") < 5)
        baseline = coalesce("site_mean", lit(self.overall["cnt_mean"]))
        extra_columns = {
            "slot": pmod("hr", lit(24)) + 24 * is_working_day.cast("int"),
            "baseline_cnt": baseline,
            "log_level": log(greatest(baseline, lit(_MIN_LEVEL))),
        }
        numeric_df = _add_numeric_features(records)
        joined_df = lookup_join(
            numeric_df, self.sites, "site_id", self.site_count, "left"
        )
        return joined_df.withColumns(numeric_features | extra_columns), list(
            numeric_features
        )

    def _scaled(self, name: str) -> Column:
        """Clip a feature to its training range and mean-normalize it; nulls become 0."""
        low, mean, high = (
            self.overall[f"{name}_{suffix}"] for suffix in ("low", "mean", "high")
        )
        clipped = least(greatest(coalesce(name, lit(mean)), lit(low)), lit(high))
        return (clipped - mean) / (high - low or 1)


def _aggregate_examples(features_df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Aggregate records into one training example per month, hour slot and weather bin.

    Poisson counts and exposures are additive, so training iterates over a table whose size is
    independent of the number of records.
    """
    group_keys = ["slot", trunc("dteday", "month")]
    group_keys += [
        floor(col(name) / width) for name, width in _WEATHER_BIN_WIDTHS.items()
    ]
    # The log link requires a positive mean, even for groups with no rentals.
    label = F.sum(greatest(col("cnt").cast("double"), lit(_MIN_LEVEL)))
    aggregated_df = features_df.groupBy(*group_keys).agg(
        *(avg(name).alias(name) for name in feature_cols),
        log(F.sum(exp("log_level"))).alias("log_level"),
        label.alias("label"),
    )
    return aggregated_df.select("slot", *feature_cols, "log_level", "label")


def _add_numeric_features(records: DataFrame) -> DataFrame:
    valid_weather = {
        name: when(col(name).between(low, high), col(name))
        for name, (low, high) in WEATHER_RANGES.items()
    }
    return records.withColumns({**valid_weather, "day": unix_date("dteday")})
