"""A semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One classifier uses only a document's text, and the other only its metadata. In each round, both score all unlabelled
documents, and each one's most confident predictions become pseudo-labelled training examples for the other. The
final score combines their calibrated probabilities, treating the two views as independent evidence.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import (
    Batches,
    RaggedArray,
    column_names,
    map_batches,
    release_memory,
    slice_text_batches,
)
from tripmart.llm.quality_views import (
    NUM_CONTENT_FEATURES,
    LogisticModel,
    extract_content_features,
    metadata_feature_indices,
    encode_metadata_features,
    probability,
)
from tripmart.llm.tables import get_shuffle_partitions, select_document_texts
from tripmart.sources.scratch import materialize

log = logging.getLogger(__name__)

# L2 regularization strength per view. Metadata has many rare values, so it needs stronger regularization.
L2_PENALTIES = {"content": 0.02, "metadata": 5.0}

VIEWS_SCHEMA = "doc_id long, row_key long, label int, has_words boolean, content binary, metadata array<int>"
SCORES_SCHEMA = "doc_id long, content_score double, metadata_score double, score double"


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    At most ``max_labelled`` labelled documents are used, sampled by a hash of their ID. One in ``calibrate_one_in``
    of them is held out for calibration. In each of up to ``exchanges`` rounds, a view pseudo-labels its top
    ``examples_per_class`` documents per class, provided their calibrated probability is at least ``confidence``.
    """

    max_labelled: int = 20_000
    calibrate_one_in: int = 4
    exchanges: int = 3
    examples_per_class: int = 250
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """Each view's calibrated classifier, the prior log odds of good quality, and each view's pseudo-label count."""

    views: dict[str, LogisticModel]
    prior: float
    pseudo_labels: dict[str, int]


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("source", "lang", "n_chars"),
    threshold: float = 0.5,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and the unlabelled documents, then score every document.

    Returns ``doc_id``, each view's probability of good quality (``content_score``, ``metadata_score``), the combined
    ``score``, and ``keep``, which is true when ``score >= threshold``. Labelled documents are scored like any other.
    The text column is read once and never shuffled.

    Text that is null or has no words scores 0. Null metadata is treated as a separate category. Every row is scored,
    including duplicates and rows with a null ID, but training examples are deduplicated by ID. Labels that are null,
    not 0 or 1, conflicting, or unmatched to a document are ignored; with no valid labels, every text scores 0.5.
    Empty input returns an empty DataFrame.
    """
    views_df = build_feature_views(documents, labels, metadata, config.max_labelled)
    model = co_train(views_df, config)
    release_memory()
    return apply_model(views_df, model).withColumn("keep", F.col("score") >= threshold)


def build_feature_views(
    documents: DataFrame, labels: DataFrame, metadata: Sequence[str], max_labelled: int
) -> DataFrame:
    """Materialize both feature views for every document, setting ``label`` for at most ``max_labelled`` IDs."""
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("vote"))
    sample = (
        mean_labels.where("vote IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    with_metadata = documents.select(
        "doc_id",
        "text",
        metadata_feature_indices(documents, metadata).alias("metadata"),
    )
    texts_df = select_document_texts(
        with_metadata, "metadata", "xxhash64(text, metadata) AS row_key"
    )
    with_labels = texts_df.join(
        F.broadcast(sample.selectExpr("doc_id", "int(vote) AS label")), "doc_id", "left"
    )
    return materialize(map_batches(with_labels, _extract_features, VIEWS_SCHEMA))


def co_train(
    views_df: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train the content and metadata classifiers.

    Only labelled and pseudo-labelled examples are collected to the driver, and ``config`` bounds both.
    """
    by_id = views_df.where("label IS NOT NULL AND has_words").groupBy("doc_id")
    deduplicated = by_id.agg(
        F.min_by(F.struct("*"), "row_key").alias("example")
    ).select("example.*")
    labelled = deduplicated.toArrow().sort_by("row_key")
    is_held_out = labelled["row_key"].to_numpy() % config.calibrate_one_in == 0
    held_out = labelled.filter(is_held_out)
    train_set = labelled.filter(~is_held_out)
    pseudo_labels = dict.fromkeys(L2_PENALTIES, train_set.slice(0, 0))
    models = {view: _fit(view, train_set, held_out) for view in L2_PENALTIES}
    for exchange in range(config.exchanges if len(train_set) else 0):
        known = np.concatenate(
            [rows["row_key"].to_numpy() for rows in (labelled, *pseudo_labels.values())]
        )
        candidates = _select_most_confident(views_df, models, known, config)
        if not len(candidates):
            break
        for student, teacher in permutations(L2_PENALTIES):
            new_examples = candidates.filter(
                candidates["teacher"].to_numpy() == teacher
            ).select(train_set.column_names)
            examples = pa.concat_tables([pseudo_labels[student], new_examples])
            # The teacher may have been refitted since, so drop pseudo-labels it no longer predicts confidently.
            error = np.abs(
                probability(
                    models[teacher].log_odds(_to_feature_matrix(examples, teacher))
                )
                - examples["label"].to_numpy()
            )
            pseudo_labels[student] = examples.filter(error <= 1 - config.confidence)
            models[student] = _fit(
                student, pa.concat_tables([train_set, pseudo_labels[student]]), held_out
            )
            log.info(
                "After exchange %d, %s has %d pseudo-labels",
                exchange + 1,
                student,
                len(pseudo_labels[student]),
            )
    num_positive = int(labelled["label"].to_numpy().sum())
    prior = math.log((num_positive + 1) / (len(labelled) - num_positive + 1))
    return QualityModel(
        models, prior, {view: len(rows) for view, rows in pseudo_labels.items()}
    )


def apply_model(views_df: DataFrame, model: QualityModel) -> DataFrame:
    """Compute the per-view and combined scores for each document.

    Both views' log odds include the prior, so it is subtracted once from their sum to avoid double counting.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            logits = [
                classifier.log_odds(_to_feature_matrix(batch, view))
                for view, classifier in model.views.items()
            ]
            combined = probability(sum(logits) - model.prior) * batch[
                "has_words"
            ].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                [batch["doc_id"], *map(probability, logits), combined],
                column_names(SCORES_SCHEMA),
            )

    return map_batches(views_df, score_batches, SCORES_SCHEMA)


def _fit(view: str, examples: pa.Table, held_out: pa.Table) -> LogisticModel:
    model = LogisticModel.fit(
        _to_feature_matrix(examples, view),
        examples["label"].to_numpy(),
        L2_PENALTIES[view],
    )
    return model.calibrated(
        _to_feature_matrix(held_out, view), held_out["label"].to_numpy()
    )


def _select_most_confident(
    views_df: DataFrame,
    models: dict[str, LogisticModel],
    known: np.ndarray,
    config: CoTrainingConfig,
) -> pa.Table:
    """Collect the top-k most confident predictions per view and class.

    Spark applies the limit within each task before the shuffle.
    """
    num_partitions = max(
        get_shuffle_partitions(views_df.sparkSession),
        views_df.sparkSession.sparkContext.defaultParallelism,
    )
    unlabelled = views_df.where("label IS NULL AND has_words").coalesce(num_partitions)
    propose = partial(
        _propose_pseudo_labels, models=models, known=known, confidence=config.confidence
    )
    candidates = map_batches(
        unlabelled, propose, f"{VIEWS_SCHEMA}, teacher string, sureness double"
    )
    confidence_window = Window.partitionBy("teacher", "label").orderBy(
        F.desc("sureness"), "row_key"
    )
    ranked = candidates.withColumn("place", F.row_number().over(confidence_window))
    return (
        ranked.where(F.col("place") <= config.examples_per_class)
        .toArrow()
        .sort_by("row_key")
    )


def _extract_features(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        features = extract_content_features(batch["text"])
        columns = {name: batch[name] for name in ("doc_id", "row_key", "label")}
        columns |= {
            "has_words": features.any(axis=1),
            "content": [row.tobytes() for row in features.astype(np.float16)],
        }
        yield pa.record_batch(columns | {"metadata": batch["metadata"]})


def _propose_pseudo_labels(
    batches: Batches,
    models: dict[str, LogisticModel],
    known: np.ndarray,
    confidence: float,
) -> Batches:
    for batch in batches:
        keys, first_indices = np.unique(batch["row_key"].to_numpy(), return_index=True)
        unseen = batch.take(first_indices[~np.isin(keys, known)])
        for view, model in models.items():
            logits = model.log_odds(_to_feature_matrix(unseen, view))
            predictions = unseen.set_column(
                unseen.schema.get_field_index("label"),
                "label",
                pa.array((logits > 0).astype(np.int32)),
            )
            predictions = predictions.append_column(
                "teacher", pa.repeat(view, len(unseen))
            )
            predictions = predictions.append_column(
                "sureness", pa.array(np.abs(logits))
            )
            yield predictions.filter(probability(np.abs(logits)) >= confidence)


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    if view == "metadata":
        return encode_metadata_features(RaggedArray.of_lists(rows[view]))
    content = np.frombuffer(
        b"".join(rows[view].to_numpy(zero_copy_only=False)), np.float16
    )
    return content.reshape(-1, NUM_CONTENT_FEATURES).astype(np.float32)
