"""Large multi-line CSV files are read in splits and yield the same rows as a single-task read."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tallymark.sources.delimited import read_csv_columns
from tests.support import configured, rows, write_files

COLUMNS = {"A": "a", "B": "b", "C": "c"}
SPLIT_READ_CONF = {
    "spark.tallymark.csvFileBytes": 100,
    "spark.sql.files.maxPartitionBytes": 3000,
    "spark.sql.files.openCostInBytes": 0,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 70,
}

# Synthetic test data: well-formed fields, plus some with stray quotes or unusual characters.
FIELDS = [
    *(
        "",
        " ",
        "né",
        '""',
        '"a,b"',
        '"say ""no"""',
        '"\n"',
        '"x\n\ny"',
        '"\n1,2,3\n"',
        '",\n,"',
    ),
    *(
        '"""\n"""',
        '"a\r\nb"',
        '"a\rb"',
        '5" snow',
        '"a"b',
        '"a" b"',
        ' "a',
        "\uffff\ufffe1",
    ),
]


def test_large_file_is_split_across_tasks(spark, tmp_path):
    expected = [
        (str(n), "one line" if n % 20 else "two\nlines", "x") for n in range(1200)
    ]
    text = "A,B,C\n" + "".join(f'{a},"{b}",{c}\n' for a, b, c in expected)
    path = write_files(tmp_path, {"long.csv": text})
    with configured(spark, SPLIT_READ_CONF):
        df = read_csv_columns(spark, f"{path}/long.csv", COLUMNS, multi_line=True)
        actual = rows(df.select("*", spark_partition_id()))
    assert sorted(row[:3] for row in actual) == sorted(expected)
    partition_ids = [row[3] for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(expected) / 4


def test_split_read_matches_whole_file_read(spark, tmp_path):
    rng = random.Random(7)

    def generate_csv(line_ending):
        records = [
            ",".join(rng.choices(FIELDS, k=rng.randrange(6))) for _ in range(600)
        ]
        records.insert(300, '1,"' + "longer,than,a split\n" * 400 + '",3')
        return line_ending.join(["", 'A,"B",c', *records]).encode()

    files = {
        "kind=1/lf 100%.csv": generate_csv("\n") + b"\n\xff,cut \xc3\n",
        "kind=2/crlf.csv": b"\xef\xbb\xbf" + generate_csv("\r\n").lstrip(),
        "kind=3/cr.csv": generate_csv("\r"),
        "kind=3/short.csv": 'A,B,C\n1,"two\nlines",3\n',
    }
    path = write_files(tmp_path, files)
    columns = COLUMNS | {"kind": "kind"}
    whole_file_rows = rows(read_csv_columns(spark, path, columns, multi_line=True))
    with configured(spark, SPLIT_READ_CONF):
        split_rows = rows(read_csv_columns(spark, path, columns, multi_line=True))
    assert len(whole_file_rows) > 1400
    assert sorted(split_rows, key=repr) == sorted(whole_file_rows, key=repr)


def test_rejects_large_files_with_mismatched_headers(spark, tmp_path):
    body = "1,2,3\n" * 50
    path = write_files(tmp_path, {"a.csv": f"A,B,C\n{body}", "b.csv": f"B,A,C\n{body}"})
    with configured(spark, SPLIT_READ_CONF), pytest.raises(
        ValueError, match="the header of"
    ):
        read_csv_columns(spark, path, COLUMNS, multi_line=True)
