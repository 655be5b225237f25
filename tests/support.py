"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallymark.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name, records):
    fields = dict(field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in fields.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in records], schema
    )


def write_tables(folder, **tables):
    """Write lists of tuples as Parquet input tables and return the directory path."""
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(name, records), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder, files):
    """Write text or binary files verbatim and return the directory path."""
    for name, content in files.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(folder)


def read_output_lines(folder):
    """Read the lines of the Spark part files in ``folder``, in filename order."""
    text = "".join(
        path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*"))
    )
    return text.split("\n")[:-1]


def rows(df):
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir, sql):
    """Run a DuckDB query on the input tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in (Path(data_dir) / f"{name}.parquet" for name in SCHEMAS):
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(rows(df), expected)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match as multisets: floats within ``tolerance``, other values exactly."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def configured(spark, settings):
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()
