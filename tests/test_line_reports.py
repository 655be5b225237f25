"""Test the reports that read planet and follow records from text files."""

import pytest

from tallymark.plans import follows, keys, planets
from tallymark.sources.sinks import MalformedInputError
from tests.awkward_rows import BOM
from tests.support import (
    assert_same_rows,
    rows,
    write_files,
    write_tables,
    read_output_lines,
)

# Both files are synthetic test data, including the malformed lines.
PLANETS_CSV = """Constellation,Star,Planet,c3,c4,value
Orion,Prime,I,x,x,30\r
Orion,Alpha,I,"x ""y"", z",x,10
Orion,Alpha,II,x,x,20,extra
Constellation,Star,Planet
Lyra,Beta,I,x,x,5
"""
MALFORMED_PLANET_LINES = {
    "Lyra,Beta": "short",
    "": "short",
    "Lyra,Beta,I,x,x,many": "bad_value",
}
FOLLOWS_TEXT = "1: 2, 3\n2: 3 4\n\n3:\r\n5: 4,4\n"
MALFORMED_FOLLOW_LINES = {"6 7": "no_colon", "x: 1": "bad_owner"}


def write_lines_file(tmp_path, text, *extra_lines):
    return write_files(
        tmp_path / "in", {"lines": text + "".join(f"{line}\n" for line in extra_lines)}
    )


def read_rejected_lines(spark, out_dir):
    return dict(
        rows(spark.read.parquet(f"{out_dir}/rejected").select("raw_line", "status"))
    )


def test_system_totals(spark, tmp_path):
    path = write_lines_file(tmp_path, PLANETS_CSV, *MALFORMED_PLANET_LINES)
    out_dir = str(tmp_path / "out")
    totals_df = planets.star_system_totals(spark, path, out_dir=out_dir)
    assert dict(rows(totals_df)) == {"Orion": 30, "Alpha Orion": 30, "Beta Lyra": 5}
    assert set(read_output_lines(f"{out_dir}/totals")) == {
        "Alpha Orion\t30",
        "Beta Lyra\t5",
        "Orion\t30",
    }
    assert read_rejected_lines(spark, out_dir) == MALFORMED_PLANET_LINES


def test_top_systems_are_written_in_order_and_headers_pass_strict_mode(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    top_df = planets.top_star_systems(
        spark, write_lines_file(tmp_path, PLANETS_CSV), 2, True, out_dir
    )
    assert sorted(rows(top_df)) == [(1, "Orion", 30), (2, "Alpha Orion", 30)]
    assert read_output_lines(f"{out_dir}/top") == ["Orion\t30", "Alpha Orion\t30"]


def test_follows_report_counts_tokens_without_validation(spark, tmp_path):
    path = write_lines_file(tmp_path, FOLLOWS_TEXT, *MALFORMED_FOLLOW_LINES, "0: a b")
    out_dir = str(tmp_path / "out")
    assert rows(follows.follows_report(spark, path, out_dir=out_dir)) == [
        (5, 0, 2, 1.6, 1)
    ]
    assert read_rejected_lines(spark, out_dir) == MALFORMED_FOLLOW_LINES


def test_follows_report_with_commas_only(spark, tmp_path):
    report_df = follows.follows_report(
        spark, write_lines_file(tmp_path, FOLLOWS_TEXT), True, strict=True
    )
    assert rows(report_df) == [(4, 1, 2, 1.25, 1)]


def test_followers_report_includes_users_without_adjacency_record(spark, tmp_path):
    path = write_lines_file(tmp_path, FOLLOWS_TEXT, *MALFORMED_FOLLOW_LINES, "0: 1 b")
    out_dir = str(tmp_path / "out")
    assert_same_rows(
        rows(follows.followers_report(spark, path, out_dir=out_dir)),
        [(5, 4, 3, 1.2, 2)],
    )
    assert read_rejected_lines(spark, out_dir) == MALFORMED_FOLLOW_LINES | {
        "0: 1 b": "bad_target"
    }


@pytest.mark.parametrize(
    "job",
    [
        planets.star_system_totals,
        planets.top_star_systems,
        follows.follows_report,
        follows.followers_report,
    ],
)
def test_strict_mode_fails_on_malformed_line(spark, tmp_path, job):
    with pytest.raises(MalformedInputError, match="not a record"):
        job(spark, write_lines_file(tmp_path, "not a record"), strict=True)


def test_strict_mode_error_includes_rejected_path_only_with_out_dir(spark, tmp_path):
    path = write_lines_file(tmp_path, FOLLOWS_TEXT, "oops", "oops")
    out_dir = str(tmp_path / "out")
    with pytest.raises(MalformedInputError, match="name an output folder"):
        follows.followers_report(spark, path, strict=True)
    with pytest.raises(MalformedInputError, match=f"see {out_dir}/rejected"):
        follows.followers_report(spark, path, strict=True, out_dir=out_dir)
    assert rows(spark.read.parquet(f"{out_dir}/rejected")) == [("oops", "no_colon", 2)]


@pytest.mark.parametrize(
    ("job", "text"),
    [
        (planets.top_star_systems, PLANETS_CSV),
        (follows.follows_report, FOLLOWS_TEXT),
        (follows.followers_report, FOLLOWS_TEXT),
    ],
)
def test_valid_input_is_not_materialized(spark, tmp_path, snapshot_sizes, job, text):
    job(
        spark, write_lines_file(tmp_path, text * 100), out_dir=str(tmp_path / "out")
    ).collect()
    assert max(snapshot_sizes) <= 4 and not list(tmp_path.rglob("*.parquet"))


def test_byte_order_mark_is_handled_consistently_in_files_and_tables(spark, tmp_path):
    lines = {
        "follow_lines": f"{BOM}1: 2",
        "planet_lines": f"{BOM}Orion,Prime,I,x,x,3",
        "key_lines": f"{BOM}test",
    }
    data_dir = write_files(tmp_path, lines)
    write_tables(tmp_path, **{name: [(1, line)] for name, line in lines.items()})
    empty_summary = [(0, None, None, None, 0)]
    assert rows(follows.out_degree_summary(spark, data_dir)) == empty_summary
    assert (
        rows(follows.follows_report(spark, f"{data_dir}/follow_lines")) == empty_summary
    )
    assert (
        rows(follows.followers_report(spark, f"{data_dir}/follow_lines"))
        == empty_summary
    )
    assert rows(planets.star_system_totals(spark, f"{data_dir}/planet_lines")) == [
        (f"{BOM}Orion", 3)
    ]
    ((bucket, _),) = rows(
        keys.hash_bucket_histogram(spark, data_dir).filter("frequency > 0")
    )
    assert (
        keys.hash_quality_report(spark, f"{data_dir}/key_lines").first().mean_bucket
        == bucket
    )
