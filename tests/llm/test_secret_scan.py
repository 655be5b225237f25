"""Test secret spans against Python regexes and verify ownership verdicts. All credentials are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import lit

from tallymark.llm import jobs, jobs_sql, secret_scan
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    assert_matches_sql,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_base_spans(text, of_values=False):
    spans = [
        (start, rule_index, f"{kind}:{start}:{end}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        for start, end in [match.span(group if of_values else 0)]
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def make_owned_documents_df(spark, records):
    schema = "doc_id long, text string, owner string, repository string"
    return with_conflicting_columns(spark.createDataFrame(records, schema))


def test_base_spans_match_python_regexes(spark, tmp_path):
    rng = random.Random(4)
    # Fake credential fragments.
    fragments = [
        "token",
        "ApiKey",
        "PASSWD",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "\U0001f30d",
        "\n",
    ]
    fragments += ["AKIA", "Q7" * 4, "0a1b2c3d4e5f", "x-y", "secret=", "AKIA" + "Z9" * 8]
    docs = [(100 + n, "".join(rng.choices(fragments, k=60))) for n in range(300)]
    docs += [
        *EDGE_CASE_DOCUMENTS,
        (20, f"{LONG_TEXT} token=abcdef"),
        (21, "token=token: abcdefgh"),
    ]
    docs += [(22, "secret=abcdef " * 5000)] * 2
    docs_df = make_documents_df(spark, docs).withColumn(
        "source", lit(None).cast("string")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    expected = []
    for doc_id, text in docs:
        spans = find_base_spans(text)
        counts = (sum(span.startswith(kind) for span in spans) for kind in BASE_RULES)
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest, spans))
    actual = [
        (
            *row[:5],
            [span for span in row[5].split(",") if span.startswith(tuple(BASE_RULES))],
        )
        for row in rows(jobs.document_secrets(spark, str(tmp_path)))
    ]
    assert_same_rows(actual, expected)


def test_ownership_distinguishes_examples_from_live_credentials(spark, as_if_huge):
    # Fake credentials for testing.
    live_secret = "k3Jq9ZpL0wXv7TnB2mRc"
    example_secret = "Zx81QmPw4LsK7dVb0NyT"
    forked_secret = "hunter42x"
    docs = [
        (1, f"see {live_secret}", "ann", "app"),
        (2, f"see {live_secret}", "ann", "tool"),
    ] * 2
    docs += [
        (3, f"token={example_secret}", owner, "app") for owner in ("ann", "bo", None)
    ]
    docs += [
        (4, f"passwd:{forked_secret}", ("ann", "bo")[n % 2], f"fork{n}")
        for n in range(10)
    ]
    docs += [(5, "password=changeme1", "cy", None), (6, None, None, None)]
    secrets_df = secret_scan.find_secrets(make_owned_documents_df(spark, docs))
    assert hashlib.sha256(live_secret.encode()).hexdigest() in {
        row.digest for row in secrets_df.collect()
    }
    expected = [(doc_id, "opaque", 4, 24, 1, 2, "owned") for doc_id in (1, 1, 2, 2)]
    expected += [(3, "assign", 6, 26, 3, 3, "copied")] * 3
    expected += [(4, "assign", 7, 16, 2, 10, "copied")] * 10
    expected += [(5, "assign", 9, 18, 1, 1, "placeholder")]
    assert_same_rows(rows(secrets_df.drop("digest")), expected)


def test_detects_passwords_in_connection_strings(spark, tmp_path):
    # Fake credentials for testing.
    secret_text = "\U0001f30d db://app:r7!kq2Zp@one.example/x and cache://:9fj3%40ks@two.example:6379"
    clean_text = (
        "http://site.example:808080/a@b ftp://me:short@host mailto:quill77@site.example"
    )
    docs = [(1, secret_text, "ann", "app"), (2, clean_text, "ann", "app")]
    docs += [
        (n, "queue://guest:guest2031@localhost", f"owner{n}", "app") for n in (3, 4, 5)
    ]
    text_by_id = {doc_id: text for doc_id, text, *_ in docs}
    actual = [
        (row.kind, text_by_id[row.doc_id][row.start : row.end], row.verdict)
        for row in secret_scan.find_secrets(
            make_owned_documents_df(spark, docs)
        ).collect()
    ]
    expected = [("url", "r7!kq2Zp", "owned"), ("url", "9fj3%40ks", "owned")]
    assert_same_rows(actual, expected + [("url", "guest2031", "copied")] * 3)

    docs_df = make_owned_documents_df(spark, docs).withColumnRenamed("owner", "source")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    report_df = jobs.document_secrets(spark, str(tmp_path))
    assert_matches_sql(report_df, tmp_path, "documents", jobs_sql.DOCUMENT_SECRETS)


def test_job_matches_reference_sql(spark, medium_dir):
    report_df = jobs.document_secrets(spark, medium_dir)
    assert report_df.filter("n_owned > 0").count() > 0
    assert_matches_sql(report_df, medium_dir, "documents", jobs_sql.DOCUMENT_SECRETS)


def test_empty_input_returns_no_rows(spark):
    assert rows(secret_scan.report_secrets(make_owned_documents_df(spark, []))) == []


def test_ownership_counts_and_verdicts_match_reference(spark, as_if_huge):
    rng = random.Random(9)
    # Fake access keys for testing.
    keys = [f"AKIA{rng.getrandbits(80):020X}" for _ in range(40)]
    docs = [
        (n, key, rng.choice([None, "a", "b", "c"][: 1 + n % 4]), str(rng.randrange(12)))
        for n, key in enumerate(keys)
        for _ in range(rng.randint(1, 25))
    ]
    expected = []
    for doc_id, key, _, _ in docs:
        repositories = {row[2:] for row in docs if row[1] == key}
        n_owners = len({owner for owner, _ in repositories})
        is_copied = n_owners >= 3 or (n_owners > 1 and len(repositories) >= 10)
        expected.append(
            (doc_id, n_owners, len(repositories), "copied" if is_copied else "owned")
        )
    secrets_df = secret_scan.find_secrets(make_owned_documents_df(spark, docs))
    secrets_df = secrets_df.select("doc_id", "n_owners", "n_repositories", "verdict")
    assert_same_rows(rows(secrets_df), expected)


def test_redaction_masks_exactly_the_detected_spans(spark):
    def reference_redact(text):
        characters = list(text)
        for _, start, end in (
            span.split(":") for span in find_base_spans(text, of_values=True)
        ):
            characters[int(start) : int(end)] = "\x01" * (int(end) - int(start))
        return re.sub("\x01+", secret_scan.MASK, "".join(characters))

    rng = random.Random(5)
    # Fake credential fragments.
    fragments = [
        "token=",
        " ",
        "\U0001f30d" * 300,
        "\n",
        "0a1b2c3d4e5f",
        " AKIA" + "9" * 30 + ".",
    ]
    docs = [(n % 7, "".join(rng.choices(fragments, k=40))) for n in range(100)]
    docs += [
        *EDGE_CASE_DOCUMENTS,
        *[(None, f"secret=abcdef {LONG_TEXT} " + "secret=abcdef " * 5000)] * 2,
    ]
    docs_df = make_documents_df(spark, docs)
    redacted_df = secret_scan.redact(docs_df, lit("owner"), "doc_id")
    assert redacted_df.columns == docs_df.columns
    expected = [(doc_id, text and reference_redact(text)) for doc_id, text in docs]
    assert_same_rows(rows(redacted_df.select("doc_id", "text")), expected)
    assert rows(secret_scan.redact(make_owned_documents_df(spark, []))) == []


def test_assignment_span_includes_keyword_and_owned_span_covers_only_value(
    spark, tmp_path
):
    # Fake credentials for testing.
    docs = [(1, '\U0001f30d Token = "r7kq2Zp"'), (2, "to\u212aen=r7kq2Zp")]
    docs_df = make_documents_df(spark, docs).withColumn("source", lit("ann"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    report_df = jobs.document_secrets(spark, str(tmp_path))
    assert dict(rows(report_df.select("doc_id", "spans"))) == {
        1: "assign:2:18,owned:11:18",
        2: "",
    }
    assert_matches_sql(report_df, tmp_path, "documents", jobs_sql.DOCUMENT_SECRETS)
