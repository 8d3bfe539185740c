"""All credentials in this module are synthetic, derived from the hash of a small number."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    documents,
    edge_case_rows,
    physical_plan,
    generate_text,
    table,
)
from tripmart.llm.queries import secret_findings
from tripmart.llm.secret_examples import generate_example_findings
from tripmart.llm.secret_scan import (
    REDACTED,
    redact_secrets,
    scan_secrets,
    train_secret_filter,
)
from tripmart.llm.tables import read_table

RANDOM_BYTES = hashlib.sha512(b"1").digest()
HEX = RANDOM_BYTES.hex()
BASE32 = base64.b32encode(RANDOM_BYTES).decode()
BASE64 = base64.b64encode(RANDOM_BYTES).decode()
ALPHANUMERIC = re.sub(r"\W", "", BASE64)

# Pairs of (surrounding text template, secret value).
SECRETS = [
    ('token = "{}"', HEX[:40]),
    ("héllo 🙂 password={} and so on", HEX[:18]),
    ("see {} here", "AKIA" + BASE32[:16]),
    ("{}", "ghp_" + ALPHANUMERIC[:36]),
    ('{{"api_key": "{}"}}', ALPHANUMERIC[5:37]),
    ("postgres://app:{}@db.example/main", ALPHANUMERIC[40:54]),
    (
        "key:\n{}\nrest",
        "-----BEGIN {0}-----\n{1}\n-----END {0}-----".format("RSA PRIVATE KEY", BASE64),
    ),
]
NON_SECRETS = [
    f"commit {HEX[:40]}",
    f'sha256 = "{HEX[:64]}"',
    "password = your_password_here",
    'api_key = "xxxxxxxxxxxxxxxxxxxx"',
    "token = config.accessToken",
    "order 4041894974608795 has shipped",
    "see release-notes-for-version-2024",
]
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


@pytest.fixture(scope="module")
def secret_filter(spark):
    return train_secret_filter(generate_example_findings(spark))


def test_classifier_is_accurate_on_held_out_findings(spark, secret_filter):
    held_out_df = generate_example_findings(spark, 1000, seed=1).selectExpr(
        "bigint(is_secret) AS doc_id",
        "concat(before, value, after) AS text",
        "path AS source",
    )
    confusion_matrix = Counter(
        (row.doc_id, row.is_secret)
        for row in scan_secrets(held_out_df, secret_filter).collect()
    )
    assert confusion_matrix[1, True] >= 0.97 * 500
    assert confusion_matrix[0, False] >= 350 and confusion_matrix[0, True] <= 10


def test_scan_locates_secrets_and_rejects_false_positives(spark, secret_filter):
    texts = [template.format(value) for template, value in SECRETS] + NON_SECRETS
    texts.append(f" {generate_text(1, 500)} ".join(texts))
    rows = [*edge_case_rows(), *enumerate(texts), (0, texts[0]), (None, texts[1])]
    findings_df = scan_secrets(documents(spark, rows), secret_filter)
    assert not re.search("Python|Pandas|Arrow|Join", physical_plan(findings_df))
    findings = findings_df.orderBy("doc_id", "start").collect()
    values = [
        dict(rows)[row.doc_id][row.start :][: row.length]
        for row in findings
        if row.is_secret
    ]
    assert values == [SECRETS[1][1], *2 * [value for _, value in SECRETS]]
    assert sum(not row.is_secret for row in findings) == 2 * len(NON_SECRETS)


def test_redaction_replaces_only_secrets(spark, secret_filter):
    def make_rows(redact: bool) -> list[tuple]:
        texts = [
            template.format(REDACTED if redact else value)
            for template, value in SECRETS
        ] + NON_SECRETS
        return [*enumerate(texts), (99, "\n".join(texts * 20)), *edge_case_rows()]

    redacted_df = redact_secrets(
        documents(spark, make_rows(redact=False)), secret_filter
    )
    expected_df = documents(spark, make_rows(redact=True))
    assert (
        redacted_df.columns == expected_df.columns
        and redacted_df.collect() == expected_df.collect()
    )
    assert redact_secrets(expected_df, secret_filter).collect() == expected_df.collect()


def test_classifier_can_be_trained_on_custom_labels(spark):
    labels_by_path = {".env": True, "tests/a.py": False}
    findings = [
        (HEX[start : start + 32], "token=", "", *item)
        for start in range(60)
        for item in labels_by_path.items()
    ]
    findings += [(None, None, None, None, None), (None, None, None, None, False)]
    custom_filter = train_secret_filter(
        table(spark, findings, FINDINGS_SCHEMA), trees=9
    )
    rows = [
        (1, f"token={HEX[:32]}", "prod/.env"),
        (2, f"token={HEX[:32]}", "tests/b.py"),
    ]
    predictions_df = scan_secrets(
        table(spark, rows, "doc_id long, text string, file string"),
        custom_filter,
        path="file",
    )
    assert dict(predictions_df.select("doc_id", "is_secret").collect()) == {
        1: True,
        2: False,
    }


def test_triaged_findings_in_corpus_folder_override_default_examples(spark, output):
    """The triaged findings invert the default labels: commit IDs are secrets and tokens are not."""
    labels = {"commit ": True, "token=": False}
    findings = [
        (HEX[start : start + 32], prefix, "", None, labels[prefix])
        for start in range(60)
        for prefix in labels
    ]
    table(spark, findings, FINDINGS_SCHEMA).write.parquet(
        f"{output}/triaged_findings.parquet"
    )
    documents(spark, enumerate(prefix + HEX[:32] for prefix in labels)).write.parquet(
        f"{output}/documents.parquet"
    )
    assert dict(
        secret_findings(spark, output).select("doc_id", "is_secret").collect()
    ) == {0: True, 1: False}


def test_corpus_redaction_replaces_only_seeded_secrets(
    spark, usual_tables, secret_filter
):
    corpus_df = read_table(spark, usual_tables, "documents")
    secret_pattern = (
        r'(?i)(?<=token = ")[0-9a-f]{40}|(?<=password=)[0-9a-f]{18}|AKIA[A-Z0-9]{16}'
    )
    expected = corpus_df.withColumn(
        "text", F.regexp_replace("text", secret_pattern, REDACTED)
    ).collect()
    assert (
        redact_secrets(corpus_df, secret_filter).collect()
        == expected
        != corpus_df.collect()
    )


def test_empty_tables(spark, secret_filter):
    assert scan_secrets(documents(spark, []), secret_filter).collect() == []
    untrained_filter = train_secret_filter(table(spark, [], FINDINGS_SCHEMA))
    assert (
        scan_secrets(documents(spark, [(1, NON_SECRETS[0])]), untrained_filter)
        .first()
        .is_secret
    )
