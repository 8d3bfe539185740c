"""Detect license names and notices in texts by diagonal voting, using only built-in Spark functions.

Where a text contains a template, their word n-grams match at a constant offset, so the matches lie on one diagonal
of the matrix of text position against template position. An inserted or deleted word shifts the remaining matches
to a neighbouring diagonal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.license_templates import (
    FAMILY_NAME_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
)
from tripmart.llm.tables import create_literal_table
from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.scratch import materialize_with_metrics

# A word is a run of ASCII letters, digits and any non-ASCII characters. ASCII letters are lowercased first.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Templates are indexed by word trigrams, or by a bigram if they have only two words.
NGRAM_SIZES = (2, 3)

# Duplicate rows are grouped only within their source partition, which bounds how many of them one task receives.
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash", "n_words", "origin"]


def find_license_spans(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    max_shift: int = 6,
) -> DataFrame:
    """Return one row per template match, with ``doc_id``, ``label``, ``first_word``, ``last_word`` and ``score``.

    Word positions are zero-based. The score is the number of template words matched in order, divided by the length
    of the template or the span, whichever is longer. Exact templates must score 1. Others must reach ``min_score``,
    and a single edit may insert or delete up to ``max_shift`` words.

    Null and empty texts have no spans. Each row is treated as a separate document, even if it is a duplicate or has
    a null id. Empty input returns no rows.
    """
    spans = _match_spans(documents, templates, min_score, max_shift).where("verified")
    return _explode_duplicates(spans).select(
        "doc_id", "label", "first_word", "last_word", "score"
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    base_templates: Sequence[LicenseTemplate] = FAMILY_NAME_TEMPLATES,
    min_score: float = 0.6,
    max_shift: int = 6,
) -> DataFrame:
    """Aggregate license spans into one row per document, in a single pass over the texts.

    Returns ``doc_id`` and ``n_words``; for ``base_templates``, the span count ``n_base``, the earliest and latest span
    starts ``first_word`` and ``last_word`` (null if none) and the ``base_labels``; and for all templates, the
    ``labels`` and the highest ``score`` (0 if none). Labels are distinct, sorted and comma-separated.

    A null text is treated as empty. Duplicate rows and null ids are handled as in ``find_license_spans``.
    """
    spans = _match_spans(
        documents,
        list(dict.fromkeys([*base_templates, *templates])),
        min_score,
        max_shift,
    )
    is_base = f"verified AND template < {len(set(base_templates))}"
    aggregations = [
        f"count_if({is_base}) AS n_base",
        f"min(first_word) FILTER (WHERE {is_base}) AS first_word",
        f"max(first_word) FILTER (WHERE {is_base}) AS last_word",
        f"array_join(sort_array(collect_set(label) FILTER (WHERE {is_base})), ',') AS base_labels",
        "array_join(sort_array(collect_set(label) FILTER (WHERE verified)), ',') AS labels",
        "coalesce(max(score) FILTER (WHERE verified), 0D) AS score",
        "min(copies) AS copies",
    ]
    return _explode_duplicates(
        spans.groupBy(DOCUMENT_KEY_COLUMNS).agg(*map(F.expr, aggregations))
    ).drop("text_hash", "origin")


def _match_spans(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate],
    min_score: float,
    max_shift: int,
) -> DataFrame:
    """Return one row per band of neighbouring diagonals. Every document gets at least one row, ``verified`` or not.

    Only matches are shuffled, and only once, because all later steps operate within a document. Duplicate rows
    produce identical matches, so their count (``copies``) is derived from how often each match repeats.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = texts.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        _split_words("text").alias("words"),
    )
    matches = (
        _explode_ngrams(
            words,
            "doc_id",
            "text_hash",
            "bigint(size(words)) AS n_words",
            "spark_partition_id() AS origin",
        )
        .join(
            _build_template_index(documents.sparkSession, templates),
            "gram_hash",
            "left",
        )
        .where(f"gram = template_gram OR position = 0 AND gram_size = {NGRAM_SIZES[0]}")
        .withColumn("template", F.expr("IF(gram = template_gram, template, NULL)"))
        .repartition(*DOCUMENT_KEY_COLUMNS)
    )
    group_keys = [
        *DOCUMENT_KEY_COLUMNS,
        "template",
        "label",
        "exact",
        "template_words",
        "gram_size",
    ]
    diagonals = matches.groupBy(
        *group_keys, F.expr("position - template_position AS diagonal")
    ).agg(
        F.collect_set(F.struct("position", "template_position")).alias("votes"),
        F.count("*").alias("ballots"),
    )
    diagonal_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "template").orderBy(
        "diagonal"
    )
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.when(
        F.col("exact"), 0
    ).otherwise(max_shift)
    duplicate_count = F.expr("min(ballots DIV size(votes)) AS copies")
    bands = (
        diagonals.withColumn("apart", is_new_band)
        .withColumn("band", F.count_if("apart").over(diagonal_window))
        .groupBy(*group_keys, "band")
        .agg(
            F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"),
            duplicate_count,
        )
        .withColumn("chain", _chain_matches())
    )
    scored = bands.selectExpr(
        *group_keys,
        "copies",
        "bigint(votes[0].position) AS first_word",
        "bigint(chain.position + gram_size - 1) AS last_word",
        "chain.words / greatest(template_words, chain.position + gram_size - votes[0].position) AS score",
    )
    threshold = F.when(F.col("exact"), 1.0).otherwise(min_score)
    return scored.withColumn(
        "verified", F.col("template").isNotNull() & (F.col("score") >= threshold)
    )


def _explode_duplicates(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "copies", F.expr("explode(array_repeat(true, int(copies)))")
    ).drop("copies")


def _chain_matches() -> Column:
    """Chain the matches that advance in both text and template. Return the last one and the ``words`` covered."""
    return F.expr("""
        aggregate(
            votes,
            named_struct('position', votes[0].position, 'place', votes[0].template_position, 'words', gram_size),
            (chain, vote) -> IF(
                vote.position > chain.position AND vote.template_position > chain.place,
                named_struct(
                    'position', vote.position,
                    'place', vote.template_position,
                    'words',
                    chain.words + least(gram_size, vote.position - chain.position, vote.template_position - chain.place)
                ),
                chain
            )
        )
        """)


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = [
        {"template": template_id, **template._asdict()}
        for template_id, template in enumerate(templates)
    ]
    table = create_literal_table(
        spark, rows, "template int, label string, text string, exact boolean"
    )
    columns = ["template", "label", "exact"]
    ngrams = _explode_ngrams(
        table.withColumn("words", _split_words("text")),
        *columns,
        "size(words) AS template_words",
    )
    index = ngrams.where(
        f"gram_size = greatest({NGRAM_SIZES[0]}, least(template_words, {NGRAM_SIZES[-1]}))"
    ).where("position = 0 OR position + gram_size <= template_words")
    index = index.drop("gram_size").withColumnsRenamed(
        {"position": "template_position", "gram": "template_gram"}
    )
    materialized, (n_too_short,) = materialize_with_metrics(
        index, f"count_if(template_words < {NGRAM_SIZES[0]})"
    )
    if n_too_short:
        raise ValueError(f"A template needs at least {NGRAM_SIZES[0]} words")
    return broadcast_if_small(materialized)


def _explode_ngrams(df: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Explode ``words`` into one row per ``position`` and n-gram size, with the ``gram`` and its hash.

    A text without words still yields position 0. N-grams at the end of a text are truncated, but match nothing
    because their nominal size is part of the hash.
    """
    shifted = [
        F.slice("words", start + 1, F.size("words")).alias(f"word_{start}")
        for start in range(NGRAM_SIZES[-1])
    ]
    zipped = df.select(
        *map(F.expr, passthrough_exprs), F.arrays_zip(*shifted).alias("runs")
    )
    passthrough_columns = zipped.columns[:-1]
    exploded = zipped.select(
        *passthrough_columns, F.posexplode_outer("runs").alias("position", "run")
    )
    ngram_structs = [
        F.struct(
            F.lit(size).alias("gram_size"),
            F.concat_ws(" ", *(f"run.word_{offset}" for offset in range(size))).alias(
                "gram"
            ),
        )
        for size in NGRAM_SIZES
    ]
    ngrams = exploded.select(
        *passthrough_columns,
        F.coalesce("position", F.lit(0)).alias("position"),
        F.inline(F.array(*ngram_structs)),
    )
    return ngrams.withColumn("gram_hash", F.xxhash64("gram_size", "gram"))


def _split_words(text_column: str) -> Column:
    """Split text into words. Splitting on one character avoids a regex, which would dominate the cost of the scan."""
    normalised = F.translate(
        text_column,
        UPPERCASE_LETTERS + SEPARATORS,
        UPPERCASE_LETTERS.lower() + " " * len(SEPARATORS),
    )
    return F.array_remove(F.split(normalised, " "), "")
