"""Test helpers and small document datasets. All text in these tests is synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    key row node label group block position serial range rank code count n score found new digest
    matches kind start end item seed seeds pattern folder license similarity quality language word
    ids n_tokens fingerprint component_id claim winner wins shard copies point cell _salt _salts
""".split()


def random_text(seed, length=60):
    """Generate random words. Texts with different seeds have no phrases in common."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu wa ze".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(length))


LONG_TEXT = random_text(0, 150_000)

# Covers null and blank text, null IDs, duplicate rows, one ID with two texts, and extreme values.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, random_text(4)),
    (4, random_text(4)),
    (5, random_text(4)),
    (6, random_text(6)),
    (6, random_text(7)),
    (None, random_text(8)),
    (None, None),
    (-(2**63), "one"),
    (
        2**63 - 1,
        "\ufeffÉté \U0001f30d\u2581x\x00 日本語\u3000e\u0301\xa0 <|endoftext|> it's  ",
    ),
    (9, LONG_TEXT),
    (10, "a" * 100_000),
]


def make_documents_df(spark, records):
    """Build a DataFrame from (doc_id, text) pairs and add all conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(list(records), "doc_id long, text string")
    )


def with_conflicting_columns(df):
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, lit("clash")))


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(df, data_dir, table_name, sql):
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(rows(df), expected.fetchall())


def min_component_ids(ids, has_edge):
    """Return the smallest non-null ID in the connected component of each entry in ``ids``.

    ``has_edge`` takes two indices into ``ids``.
    """
    min_id_by_index = {}
    for root in range(len(ids)):
        if root not in min_id_by_index:
            component, unvisited = [root], set(
                range(root + 1, len(ids))
            ) - min_id_by_index.keys()
            for index in component:
                neighbors = {other for other in unvisited if has_edge(index, other)}
                component += neighbors
                unvisited -= neighbors
            min_id = min(
                (ids[index] for index in component if ids[index] is not None),
                default=None,
            )
            min_id_by_index |= dict.fromkeys(component, min_id)
    return [min_id_by_index[index] for index in range(len(ids))]
