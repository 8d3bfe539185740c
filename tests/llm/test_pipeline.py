from __future__ import annotations

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up import (
    replace_random_words,
    generate_low_quality_text,
    edge_case_rows,
    generate_text,
    table,
)
from tripmart.llm.tables import read_table
from tripmart.llm.tokens import resolve_vocabulary_path

BENCHMARK_ITEM = generate_text(5000, 30)

# Fake credential, used only in tests.
PASSWORD = hashlib.sha1(b"1").hexdigest()[:20]

CLEAN_ROWS = [(doc_id, generate_text(doc_id, 40 + doc_id)) for doc_id in range(160)]
LOW_QUALITY_ROWS = [
    (doc_id, generate_low_quality_text(doc_id)) for doc_id in range(200, 260)
]
DUPLICATE_ROWS = [
    (300, CLEAN_ROWS[150][1]),
    (301, replace_random_words(CLEAN_ROWS[151][1], 0.01, 1)),
]
CONTAMINATED_ROWS = [
    (302, f"{generate_text(302, 50)} {BENCHMARK_ITEM} {generate_text(303, 20)}")
]
SECRET_ROW = (
    304,
    f"{generate_text(304, 80)} password={PASSWORD} {generate_text(305, 20)}",
)
EDGE_CASE_ROWS = [row for row in edge_case_rows() if row[0] not in (9005, 9006)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = [
        *CLEAN_ROWS,
        *LOW_QUALITY_ROWS,
        *DUPLICATE_ROWS,
        *CONTAMINATED_ROWS,
        SECRET_ROW,
        *EDGE_CASE_ROWS,
    ]
    rows = [
        (doc_id, text, None, "web", len(text) if text else None)
        for doc_id, text in texts
    ]
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in [*CLEAN_ROWS[:100], *LOW_QUALITY_ROWS[:40]]
    ]
    tables = {
        "documents": table(
            spark,
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return corpus_dir


def test_pipeline_applies_every_stage_and_packs_remaining_documents(
    spark, corpus, monkeypatch
):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run_stage(session, docs, sf_dir):
            stage_inputs[name] = docs
            return stage(session, docs, sf_dir)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, corpus).orderBy("piece").collect()

    assert all(
        docs.dtypes == stage_inputs["quality"].dtypes for docs in stage_inputs.values()
    )
    ids_by_stage = [
        {row.doc_id for row in docs.select("doc_id").collect()}
        for docs in stage_inputs.values()
    ]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [
        {*dict(LOW_QUALITY_ROWS), 9001, 9002, 9003},
        {300, 301, 2**63 - 1},
        {302},
        set(),
    ]

    retained_rows = stage_inputs["packing"].collect()
    expected = dict(
        [
            *CLEAN_ROWS,
            *EDGE_CASE_ROWS,
            (304, SECRET_ROW[1].replace(PASSWORD, "[REDACTED]")),
        ]
    )
    assert len(retained_rows) == len(ids_by_stage[-1])
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path())
    for row in retained_rows:
        tokens = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == row.doc_id), "<u4"
        ).tolist()
        assert tokenizer.decode(tokens[:-1]) == row.text == expected[
            row.doc_id
        ] and row.n_chars == len(row.text)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, corpus, name):
    empty_df = read_table(spark, corpus, "documents").where("source = 'nowhere'")
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, corpus).collect() == []
