"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Every stage takes the SparkSession, the output of the previous stage, and the corpus directory for any other tables it
reads. All but the last preserve the input schema. Rows that share a ``doc_id``, including null, are kept or dropped
together. A stage returns no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.cotraining import score_quality
from tripmart.llm.decontamination import find_leaks
from tripmart.llm.jaccard_join import cluster_near_duplicates
from tripmart.llm.packing import pack_pieces, tokenize_into_pieces
from tripmart.llm.secret_examples import load_labelled_findings
from tripmart.llm.secret_scan import redact_secrets, train_secret_filter
from tripmart.llm.tables import semi_join, read_table, anti_join
from tripmart.session import build_session
from tripmart.sources.scratch import materialize, materialize_with_metrics


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents rejected by the co-trained classifier, including those with null or empty text."""
    scores_df = score_quality(docs, read_table(spark, sf_dir, "labels"))
    return anti_join(docs, materialize(scores_df.where("NOT keep").select("doc_id")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster, and deduplicate its rows if they are repeated.

    Documents with no words or a null id belong to no cluster and are kept.
    """
    row_counts_df = (
        cluster_near_duplicates(docs).groupBy("doc_id", "component_id").count()
    )
    duplicates_df = row_counts_df.selectExpr(
        "doc_id", "doc_id <=> component_id AS stays", "count"
    ).where("NOT stays OR count > 1")
    duplicates_df, (num_repeated_ids,) = materialize_with_metrics(
        duplicates_df, "count_if(stays)"
    )
    unique_df = anti_join(docs, duplicates_df.select("doc_id"))
    if not num_repeated_ids:
        return unique_df
    return unique_df.union(
        semi_join(docs, duplicates_df.where("stays").select("doc_id")).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item. Documents with null or empty text are kept."""
    return anti_join(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact each secret and update ``n_chars``. All other documents, including those with null text, are unchanged."""
    return redact_secrets(
        docs,
        train_secret_filter(load_labelled_findings(spark, sf_dir)),
        length="n_chars",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of every document piece, along with its position in the packed 2,048-token sequences."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
