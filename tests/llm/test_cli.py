"""Test the CLI for the training-data jobs."""

from tallymark import cli
from tallymark.llm import jobs, merge_dropout
from tests.llm.support import make_documents_df
from tests.support import rows


def test_cli_runs_job_with_options(spark, tmp_path):
    make_documents_df(spark, [(1, "the end")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    output_path = f"{tmp_path}/saved"
    cli.main(
        ["dropout-pieces", str(tmp_path), "--dropout", "1", "--save", output_path],
        [jobs],
    )
    assert rows(spark.read.parquet(output_path).select("n_tokens")) == [(8,)]
    assert rows(merge_dropout.decode(spark.read.parquet(output_path))) == [
        (1, "the end")
    ]
