"""Hourly bike rental reports and demand modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tallymark.operators import demand, rentals
from tallymark.plans import inputs
from tallymark.sources import sinks
from tallymark.sources.delimited import read_csv_inferred
from tallymark.sources.scratch import resolve_output_folder, snapshot

REPORT_MONTH = "2012-01"


def rental_report(
    spark: SparkSession,
    csv_path: str,
    month: str = REPORT_MONTH,
    k: int = 5,
    view: str = "rentals",
) -> DataFrame:
    """Report a rentals CSV's row count, hourly mean, peak hours and one month's mean daily total.

    Registers the data as a SQL view with the name given by ``view``.
    """
    # All-null columns are inferred as strings, so cast the three required columns explicitly.
    records = read_csv_inferred(spark, csv_path, view).select(
        col("dteday").cast("date"), col("hr").cast("int"), col("cnt").cast("long")
    )
    return rentals.build_report(records, month, k)


def rental_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rental count for each hour of the day."""
    return rentals.compute_hourly_means(inputs.read_rentals(spark, data_dir))


def top_hours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` hours of the day by mean rental count."""
    return rentals.get_busiest_hours(
        rental_hour_means(spark, data_dir).select("hr", "mean_cnt"), k
    )


def rental_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly rentals into daily totals."""
    return rentals.compute_daily_totals(inputs.read_rentals(spark, data_dir))


def mean_daily_total(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Compute the mean daily total for one month, reading only that month's rows."""
    return rentals.mean_daily_total(inputs.read_rentals(spark, data_dir), month)


def rental_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's mean daily rentals, busiest day and year-over-year change."""
    return rentals.summarise_by_month(inputs.read_rentals(spark, data_dir))


def rental_site_peak_hours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each site's ``k`` busiest hours, separately for working and non-working days."""
    return rentals.get_site_peak_hours(inputs.read_rentals(spark, data_dir), k)


def rental_site_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each site's daily totals."""
    return rentals.compute_site_trends(inputs.read_rentals(spark, data_dir))


def rental_demand_model(
    spark: SparkSession,
    data_dir: str,
    held_out_from: str = "2012-10-01",
    out_dir: str | None = None,
) -> DataFrame:
    """Train an hourly demand model on records before ``held_out_from`` and score the holdout set.

    Writes the ``model``, the saved model's ``predictions``, and an RMSE text summary to ``errors``.
    """
    output_path = resolve_output_folder(spark, out_dir, "demand-model")
    is_held_out = col("dteday") >= lit(held_out_from).cast("date")
    records = snapshot(
        demand.get_valid_records(inputs.read_rentals(spark, data_dir)),
        training=count_if(~is_held_out),
    )
    output_columns = ["record_id", "site_id", "dteday", "hr", "cnt"]
    if not records.metrics["training"]:
        return records.df.select(
            *output_columns, lit(0.0).alias("predicted_cnt")
        ).limit(0)

    demand.train(records.df.filter(~is_held_out), f"{output_path}/model")
    scored_records = demand.predict(
        records.df.filter(is_held_out), f"{output_path}/model"
    )
    predictions = sinks.write_table(scored_records, f"{output_path}/predictions")
    records.release()
    sinks.write_summary(demand.compute_rmse(predictions), f"{output_path}/errors")
    return predictions.select(*output_columns, "predicted_cnt")
