"""The raw input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.sources.folders import exists

SCHEMAS = {
    "corpus_files": "file_path string, dataset string, modified_at timestamp_ntz, body string",
    "follow_lines": "line_no long, raw_line string",
    "follow_events": "event_id long, follower_id long, followed_id long, followed_at timestamp_ntz",
    "planet_lines": "line_no long, raw_line string",
    "key_lines": "line_no long, key_text string",
    "station_readings": (
        "station string, station_name string, obs_date string, prcp string, "
        "tmax string, tmin string, loaded_at timestamp_ntz"
    ),
    "hourly_rentals": (
        "record_id long, site_id long, dteday date, hr int, working_day boolean, "
        "temp_c double, humidity int, cnt long, reported_at timestamp_ntz"
    ),
}

# Additional columns of a corpus table that may split large files across rows.
_CHUNK_FIELDS = "piece_start long, starts_file boolean, is_divided boolean"

# For each table, a column with enough distinct values to use as a repartition key.
HIGH_CARDINALITY_COLUMNS = {
    "corpus_files": "file_path",
    "follow_lines": "line_no",
    "follow_events": "event_id",
    "planet_lines": "line_no",
    "key_lines": "line_no",
    "station_readings": "obs_date",
    "hourly_rentals": "record_id",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table using its declared schema."""
    schema = SCHEMAS[table]
    path = table_path(data_dir, table)
    partition_folders = (f"{path}/is_divided={value}" for value in ("false", "true"))
    if table == "corpus_files" and any(
        exists(spark, folder) for folder in partition_folders
    ):
        schema = f"{schema}, {_CHUNK_FIELDS}"
    return spark.read.schema(schema).parquet(path).select(column_names(schema))


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, such as those in ``SCHEMAS``."""
    return [field.split()[0] for field in schema.split(",")]
