from __future__ import annotations

import re
from collections import Counter
from importlib.resources import files

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.made_up import documents, edge_case_rows, physical_plan, generate_text
from tripmart.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from tripmart.llm.licenses import find_license_spans, scan_licenses
from tripmart.llm.queries import license_scan
from tripmart.llm.tables import read_table

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]

LICENSE_NAME_TEXTS = [
    "MIT License",
    "cc by cc by CC-BY cc_by",
    "the gnu\ngeneral,public   LICENSE and the apache license",
    "gnu general public",
    "gnu general public domain license general public license",
    "admit license; mit licensed; mité license; mit\xa0license; MİT LICENSE",
    "cc",
    "x".join(map(chr, range(300))),
    generate_text(1, 5000) + " apache license",
]


def run_reference_sql(docs) -> pa.Table:
    with duckdb.connect() as connection:
        connection.from_arrow(docs.select("doc_id", "text").toArrow()).create(
            "documents"
        )
        return pa.table(
            connection.sql(
                files("tripmart.llm")
                .joinpath("sql/license_name_places.sql")
                .read_text()
            )
        )


def test_matches_license_names_as_consecutive_words(spark):
    docs = documents(spark, [*enumerate(LICENSE_NAME_TEXTS), *edge_case_rows()])
    result = scan_licenses(docs)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(result)
    )
    result = result.toArrow()
    assert_same_rows(result.select(BASE_COLUMNS), run_reference_sql(docs))
    assert sum(result["n_base"].to_pylist()) == 8
    assert all(
        row["labels"] == row["base_labels"] and row["score"] == bool(row["labels"])
        for row in result.to_pylist()
    )


def test_license_scan_query_matches_reference_sql_and_adds_labels(spark, usual_tables):
    result = license_scan(spark, usual_tables).toArrow()
    assert_same_rows(
        result.select(BASE_COLUMNS),
        run_reference_sql(read_table(spark, usual_tables, "documents")),
    )
    assert {"gpl,gpl-3.0", "cc-by,cc-by-nc", "all-rights-reserved"} <= set(
        result["labels"].to_pylist()
    )


def test_duplicate_rows_each_get_a_result_and_span_multiple_partitions(spark):
    docs = spark.range(900, numPartitions=12).selectExpr(
        "7L AS doc_id", "'cc by or MIT license' AS text"
    )
    actual = (
        scan_licenses(docs)
        .select(*BASE_COLUMNS, F.spark_partition_id().alias("task"))
        .collect()
    )
    assert [row[:-1] for row in actual] == [(7, 5, 2, 0, 3, "cc-by,mit")] * 900
    assert len({row.task for row in actual}) > 1
    assert Counter(row.label for row in find_license_spans(docs).collect()) == {
        "cc-by": 900,
        "mit": 900,
    }


def test_merges_edited_notices_across_diagonals_but_not_scattered_fragments(spark):
    words = re.findall(r"\w+", NOTICE_TEMPLATES[0].text)
    fragments = [
        " ".join(words[start : start + 16]) for start in range(0, len(words), 16)
    ]
    texts = [
        f"{generate_text(1, 10)} {' '.join(words)} {generate_text(2, 100)} {' '.join(words)}",
        " ".join([*words[:15], "Acme", "Widget", *words[15:30], *words[33:]]),
        f" {generate_text(3, 30)} ".join(fragments),
        " ".join(reversed(fragments)),
        " ".join(words[:20]),
    ]
    spans = (
        find_license_spans(documents(spark, enumerate(texts)))
        .orderBy("doc_id", "first_word")
        .collect()
    )
    num_words = len(words)
    assert [tuple(span) for span in spans] == [
        (0, "mit-notice", 10, 9 + num_words, 1.0),
        (0, "mit-notice", 110 + num_words, 109 + 2 * num_words, 1.0),
        (1, "mit-notice", 0, num_words - 2, (num_words - 3) / num_words),
    ]


def test_empty_input_returns_no_rows_and_single_word_template_raises(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 2 words"):
        find_license_spans(
            documents(spark, []), [LicenseTemplate("short", "unlicense")]
        )
