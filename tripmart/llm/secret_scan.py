"""Detect and redact credentials: regexes match candidates, and a random forest filters out false positives.

The forest is trained with Spark ML and then compiled to a single SQL expression. The scan itself uses only built-in
Spark functions, and scores all of a document's candidates within its row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.secret_features import CANDIDATE_PATTERN, build_feature_array
from tripmart.sources.scratch import materialize_with_metrics

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest. Each tree is a SQL expression that votes 0 or 1 on a feature array named ``f``."""

    trees: tuple[str, ...]

    @property
    def share_of_votes(self) -> str:
        return f"({' + '.join(self.trees)}) / {len(self.trees)}"


def train_secret_filter(
    findings: DataFrame,
    trees: int = 25,
    max_depth: int = 8,
    max_findings: int = 100_000,
    seed: int = 0,
) -> SecretFilter:
    """Train a random forest on findings: ``value``, the text ``before`` and ``after`` it, ``path``, ``is_secret``.

    At most ``max_findings`` rows are used, sampled by hash. Unlabelled findings are dropped, duplicates are kept,
    and other nulls are treated as empty strings. If no findings remain, there are no negative examples, so the
    filter classifies every candidate as a secret.
    """
    input_columns = [F.col(name) for name in ("value", "before", "after", "path")]
    sample_df = (
        findings.where("is_secret IS NOT NULL")
        .orderBy(F.xxhash64(*input_columns), "is_secret")
        .limit(max_findings)
    )
    training_df = sample_df.select(
        build_feature_array(*input_columns).alias("numbers"),
        F.col("is_secret").cast("double").alias("label"),
    )
    training_df, (min_label, max_label) = materialize_with_metrics(
        training_df, "min(label)", "max(label)"
    )
    if min_label == max_label:
        return SecretFilter(("0" if min_label == 0 else "1",))
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    )
    model = classifier.fit(
        training_df.select(array_to_vector("numbers").alias("features"), "label")
    )
    return SecretFilter(
        tuple(
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in model.trees
        )
    )


def scan_secrets(
    documents: DataFrame,
    secret_filter: SecretFilter,
    path: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each document's full text and return one row per candidate secret, without the matched value.

    Returns ``doc_id``, ``start`` (a zero-based character offset), ``length``, ``value_sha256`` (for tracing a secret
    across the corpus), the model's ``score``, and ``is_secret``, which is true if the score is at least ``threshold``.
    ``path`` names the column containing the document's source path, if there is one.

    Null and empty texts have no candidates. A null path is treated as empty, and a null id is passed through. Rows
    with the same id, text and path are deduplicated. Empty input returns no rows.
    """
    scored_df = _score_candidates(documents, secret_filter, path).select(
        "document.doc_id",
        F.xxhash64("document.text", "path").alias("row_hash"),
        F.arrays_zip(
            "values", "scores", F.transform("gaps", F.length).alias("skipped")
        ).alias("found"),
    )
    exploded_df = scored_df.select("doc_id", "row_hash", F.posexplode_outer("found"))
    candidates_df = exploded_df.where("col.values IS NOT NULL").selectExpr(
        "doc_id",
        "row_hash",
        "pos",
        "col.skipped",
        "bigint(length(col.values)) AS length",
        "sha2(col.values, 256) AS value_sha256",
        "col.scores AS score",
    )
    end_offset = F.sum(F.expr("skipped + length")).over(
        Window.partitionBy("doc_id", "row_hash").orderBy("pos")
    )
    return candidates_df.distinct().select(
        "doc_id",
        (end_offset - F.col("length")).alias("start"),
        "length",
        "value_sha256",
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )


def redact_secrets(
    documents: DataFrame,
    secret_filter: SecretFilter,
    path: str | None = "source",
    threshold: float = 0.5,
    length: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``[REDACTED]``, keeping all rows and columns. Requires no shuffle.

    ``length`` names a character count column to update after redaction. Rows without secrets, including those with
    null or empty text, are returned unchanged.
    """
    masked_values = F.zip_with(
        "values",
        "scores",
        lambda value, score: F.when(score >= threshold, REDACTED).otherwise(value),
    )
    redacted_text = F.array_join(
        F.zip_with(
            "gaps", masked_values, lambda gap, value: F.concat_ws("", gap, value)
        ),
        "",
    )
    redacted_document = F.col("document").withField("text", redacted_text)
    if length:
        redacted_document = redacted_document.withField(
            length, F.length(redacted_text).cast(documents.schema[length].dataType)
        )
    result = F.when(F.array_max("scores") >= threshold, redacted_document).otherwise(
        F.col("document")
    )
    # Expand the struct with a generator (inline) so it is evaluated once per row rather than once per column.
    return _score_candidates(documents, secret_filter, path).select(
        F.inline(F.array(result))
    )


def _score_candidates(
    documents: DataFrame, secret_filter: SecretFilter, path: str | None
) -> DataFrame:
    """Return each row as a ``document`` struct with its candidate ``values``, surrounding ``gaps`` and ``scores``."""
    matches_df = documents.select(
        F.struct("*").alias("document"),
        (F.col(path) if path in documents.columns else F.lit(None))
        .cast("string")
        .alias("path"),
        F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0).alias("values"),
    ).withColumn(
        "gaps",
        F.when(F.size("values") > 0, F.split("document.text", CANDIDATE_PATTERN)),
    )
    gaps = F.col("gaps")
    features = F.transform(
        "values",
        lambda value, i: build_feature_array(
            value, gaps[i], gaps[i + 1], F.col("path")
        ),
    )
    scores = F.expr(f"transform(numbers, f -> {secret_filter.share_of_votes})")
    return matches_df.withColumn("numbers", features).withColumn("scores", scores)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Compile a tree's debug string to SQL. A node is "If (feature n <= x)" then "Else ...", or "Predict: y"."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return str(round(float(line.split()[-1])))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"IF(f[{feature_index}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"
