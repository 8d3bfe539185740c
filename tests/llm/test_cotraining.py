from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.made_up import (
    generate_low_quality_text,
    edge_case_rows,
    generate_text,
    table,
)
from tripmart.llm import cotraining
from tripmart.llm.cotraining import (
    CoTrainingConfig,
    apply_model,
    co_train,
    build_feature_views,
    score_quality,
)
from tripmart.llm.quality_views import LogisticModel, probability
from tripmart.llm.tables import read_table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


def test_calibration_corrects_overconfident_model():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 1))
    labels = rng.random(20_000) < probability(0.5 * features[:, 0] + 1)
    model = LogisticModel(np.array([4.0]), 0.0).calibrated(features, labels)
    assert (model.weights[0], model.bias) == pytest.approx((0.5, 1), abs=0.06)


def test_cotraining_generalizes_to_unlabelled_defects_and_sources(spark):
    """Only all-caps text is labelled low quality. Its source also has repetitive text; a second source has only that."""
    groups = {
        "good": ("news", None),
        "shouting": ("farm", 0),
        "stuttering": ("farm", 1),
        "elsewhere": ("mill", 1),
    }
    rows, group_names = [], []
    for group_name, (source, defect_type) in groups.items():
        for doc_id in range(len(rows), len(rows) + 500):
            rows.append(
                (
                    doc_id,
                    (
                        generate_text(doc_id, 70)
                        if defect_type is None
                        else generate_low_quality_text(3 * doc_id + defect_type)
                    ),
                    source,
                    "en",
                    None,
                )
            )
            group_names.append(group_name)
    labels = [(doc_id, int(doc_id < 500)) for doc_id in range(1000) if doc_id % 5]
    views = build_feature_views(
        table(spark, rows, DOCUMENTS_SCHEMA),
        table(spark, labels, LABELS_SCHEMA),
        ["source"],
        10_000,
    )

    def compute_mean_scores(num_rounds: int) -> tuple[float, float]:
        scores = apply_model(
            views,
            co_train(
                views, CoTrainingConfig(exchanges=num_rounds, examples_per_class=400)
            ),
        ).collect()
        return np.mean(
            [row[1:3] for row in scores if group_names[row.doc_id] == "elsewhere"],
            axis=0,
        )

    assert min(compute_mean_scores(0)) > 0.25 and max(compute_mean_scores(3)) < 0.1


def test_classifies_held_out_documents_accurately(spark, usual_tables):
    labels_df = read_table(spark, usual_tables, "labels")
    scores_df = score_quality(
        read_table(spark, usual_tables, "documents"), labels_df.where("doc_id % 2 = 0")
    )
    metrics_df = scores_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").selectExpr(
        "avg(int(keep)) FILTER (WHERE quality = 1)",
        "avg(int(keep)) FILTER (WHERE quality = 0)",
        "avg(pow(score - quality, 2))",
    )
    true_positive_rate, false_positive_rate, brier_score = metrics_df.first()
    assert (
        true_positive_rate >= 0.98 and false_positive_rate <= 0.1 and brier_score < 0.02
    )


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_low_quality_text(n) if n % 4 == 0 else generate_text(n, 60),
            rng.choice(["a", None]),
            None,
            n,
        )
        for n in range(300)
    ]
    edge_cases = [
        (doc_id, text, None, "en", -(2**63)) for doc_id, text in edge_case_rows()
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] * 2
    labels += [(1, 0), (None, 1), (201, None), (202, 7), (777, 0), (9001, 1)]
    scores = score_quality(
        table(spark, rows + edge_cases, DOCUMENTS_SCHEMA),
        table(spark, labels, LABELS_SCHEMA),
    ).collect()
    assert len(scores) == len(rows + edge_cases) and all(
        0 <= row.score <= 1 for row in scores
    )
    rejected_ids = {row.doc_id for row in scores if not row.keep}
    assert rejected_ids - {9005, 9006} == {*range(0, 300, 4), 9001, 9002, 9003}


def test_deduplicates_labelled_examples_by_doc_id(spark, monkeypatch):
    rows = [
        (
            n,
            generate_low_quality_text(n) if n % 4 == 0 else generate_text(n, 60),
            "a",
            "en",
            n,
        )
        for n in range(80)
    ]
    rows += [rows[1]] * 500 + [
        (2, generate_text(1000 + n, 60), "a", "en", n) for n in range(500)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(80)]
    views = build_feature_views(
        table(spark, rows, DOCUMENTS_SCHEMA),
        table(spark, labels, LABELS_SCHEMA),
        ["source"],
        80,
    )
    original_fit = cotraining._fit
    example_counts = set()

    def fit_spy(view, seeds, held_out):
        example_counts.add(len(seeds) + len(held_out))
        return original_fit(view, seeds, held_out)

    monkeypatch.setattr(cotraining, "_fit", fit_spy)
    co_train(views)
    assert example_counts == {80}


def test_handles_empty_documents_or_labels(spark):
    docs = table(spark, [(1, "some text", "a", "en", 9)], DOCUMENTS_SCHEMA)
    labels_df = table(spark, [(1, 1)], LABELS_SCHEMA)
    assert score_quality(docs.limit(0), labels_df).collect() == []
    assert score_quality(docs, labels_df.limit(0)).select(
        "score", "keep"
    ).collect() == [(0.5, True)]
