"""Queries that run each operator with its production settings on the full tables of a corpus folder.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. It may also contain
``triaged_findings`` (value, before, after, path, is_secret), which is then used to train the secret filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.cotraining import score_quality
from tripmart.llm.grid_join import near_duplicate_vectors
from tripmart.llm.jaccard_join import cluster_near_duplicates
from tripmart.llm.licenses import scan_licenses
from tripmart.llm.packing import pack_pieces, tokenize_into_pieces
from tripmart.llm.secret_examples import load_labelled_findings
from tripmart.llm.secret_scan import scan_secrets, train_secret_filter
from tripmart.llm.sharding import assign_shards
from tripmart.llm.tables import read_table
from tripmart.llm.training_order import write_training_order


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shuffled binary shards of 2,048-token sequences, and return the slot index."""
    return write_training_order(read_table(spark, folder, "documents"))


def pattern_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in 2,048-token sequences, with a checksum instead of its token ids."""
    return pack_pieces(
        tokenize_into_pieces(read_table(spark, folder, "documents")).drop("ids")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, folder, "documents"))


def best_fit_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes. Assignments are not stable when resharding to 17."""
    assignments_df = assign_shards(read_table(spark, folder, "documents"), shards=16)
    return assignments_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return every candidate secret, classified by a random forest trained on the labelled findings."""
    return scan_secrets(
        read_table(spark, folder, "documents"),
        train_secret_filter(load_labelled_findings(spark, folder)),
    )


def jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links and cluster at cosine similarity 0.95, and whether deduplication keeps it."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether to keep it."""
    return score_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
