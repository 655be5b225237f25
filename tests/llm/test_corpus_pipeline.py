"""Test the effect of each pipeline stage. The corpus, its PII and its secrets are synthetic."""

import pytest

import corpus_pipeline
from tallymark.llm import inputs, merge_dropout
from tallymark.sources.scratch import snapshot
from tests.llm.support import EDGE_CASE_DOCUMENTS, random_text, with_conflicting_columns
from tests.support import configured, rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture(autouse=True)
def own_key(spark):
    with configured(spark, {inputs.PSEUDONYM_KEY_SETTING: "made up for the test"}):
        yield


def write_inputs(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(
            spark.createDataFrame(tables.get(name, []), schema)
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    benchmark_text = random_text(99, 30)
    ip_address = "192.0.2.1"
    high_quality_docs = [(n, random_text(n)) for n in range(100, 130)]
    low_quality_docs = [
        (n, random_text(n).replace(" ", " | ")) for n in range(200, 215)
    ]
    targeted_docs = [
        (300, random_text(100).upper().lower()),
        (301, f"{random_text(301)} {benchmark_text}"),
    ]
    secrets = ["hunter2x9", "Zq7Lm2Xv9Rt4Kp8Wn3Bs"]
    targeted_docs += [
        (
            302,
            f"{random_text(302, 300)} {ip_address} password={secrets[0]} {secrets[1]}",
        )
    ]
    records = EDGE_CASE_DOCUMENTS + high_quality_docs + low_quality_docs + targeted_docs
    labels = [(i, 1) for i, _ in EDGE_CASE_DOCUMENTS + high_quality_docs] + [
        (i, 0) for i, _ in low_quality_docs
    ]
    data_dir = write_inputs(
        spark,
        tmp_path,
        documents=[
            (i, text, None, None, text and len(text) or None) for i, text in records
        ],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs_df, dropped_ids = inputs.read_documents(spark, data_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = snapshot(
            stage(spark, with_conflicting_columns(docs_df), data_dir)
        ).df
        assert output_df.dtypes == docs_df.select(*inputs.DOCUMENT_COLUMNS).dtypes
        dropped_df = (
            docs_df.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .orderBy("doc_id")
        )
        docs_df, dropped_ids[name] = output_df, [
            doc_id for (doc_id,) in rows(dropped_df)
        ]
    assert dropped_ids == {
        "quality": [i for i, _ in low_quality_docs],
        "near_duplicates": [None, 2, 3, 4, 5, 300],
        "decontamination": [301],
        "pseudonyms": [],
    }
    hex_row, redacted_row = sorted(
        row for row in docs_df.collect() if row[:2] not in records
    )
    assert hex_row[:2] == (10, "<SECRET>")
    assert redacted_row.doc_id == 302 and ip_address not in redacted_row.text
    assert redacted_row.text.endswith(" password=<SECRET> <SECRET>")
    assert redacted_row.n_chars == len(redacted_row.text)

    decoded_df = merge_dropout.decode(corpus_pipeline.run(spark, data_dir))
    assert set(rows(decoded_df)) == {
        (row.doc_id, row.text or "") for row in docs_df.collect()
    }


def test_empty_tables(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_inputs(spark, tmp_path))) == []
