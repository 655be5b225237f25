"""End-to-end CLI tests, from importing raw files to job output."""

import pytest

from tallymark import cli
from tests.support import assert_same_rows, rows, write_files


def test_options_match_job_signatures():
    parse_args = cli.build_parser().parse_args
    grid_args = parse_args(
        ["hll-accuracy-grid", "tables", "--seeds", "0x1f", "7", "--sizes", "16", "64"]
    )
    assert (grid_args.data_dir, grid_args.seeds, grid_args.sizes) == (
        "tables",
        ["0x1f", "7"],
        [16, 64],
    )
    report_args = parse_args(["follows-report", "lines", "--commas-only"])
    assert (report_args.commas_only, report_args.strict, report_args.out_dir) == (
        True,
        False,
        None,
    )
    assert parse_args(["follow-hop-distances", "tables", "--origin", "5"]).origin == 5


def test_table_jobs_read_imported_corpus(spark, tmp_path):
    files = {"tiny/a.txt": "x y x", "big/1/b.txt": "x", "big/c.txt": ""}
    input_dir = write_files(tmp_path / "in", files)
    data_dir = str(tmp_path / "tables")
    out_dir = str(tmp_path / "saved")
    cli.main(["import-corpus", input_dir, data_dir])
    cli.main(["dataset-word-summary", data_dir, "--save", out_dir])
    expected = [("tiny", 1, 3, 2, 1, 1, 3), ("big", 2, 1, 1, 1, 0, 1)]
    assert_same_rows(rows(spark.read.parquet(out_dir)), expected)


def test_imported_keys_are_hashed_and_printed(spark, tmp_path, capsys):
    write_files(tmp_path, {"keys": "test\n"})
    cli.main(["import-lines", "key_lines", str(tmp_path / "keys"), str(tmp_path)])
    cli.main(["hash-keys", str(tmp_path), "--seed", "0x9747b28c"])
    assert "0x704b81dc" in capsys.readouterr().out


def test_later_import_updates_existing_reading(spark, tmp_path):
    for tmax in (50, 40):
        write_files(
            tmp_path, {"w.csv": f"STATION,NAME,DATE,TMAX,TMIN\nA,a,20200101,{tmax},1\n"}
        )
        cli.main(["import-readings", str(tmp_path / "w.csv"), str(tmp_path)])
    cli.main(
        ["upsert-latest-readings", str(tmp_path), "--save", str(tmp_path / "saved")]
    )
    assert rows(spark.read.parquet(str(tmp_path / "saved")).select("tmax")) == [(40.0,)]


def test_invalid_arguments_exit_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["hll-distinct-words", str(tmp_path), "1000"])
    assert exc_info.value.code == 1 and "power of two" in capsys.readouterr().err
