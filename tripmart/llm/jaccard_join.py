"""Exact Jaccard similarity self-join of documents on their word shingles, using PartEnum signatures.

1. Deduplicate documents with identical shingle sets.
2. Compute signatures for the remaining sets. Candidates are the sets that share signatures, and enough shingles to
   reach the similarity threshold.
3. Compare each candidate with two of the documents it shares a signature with: the one with the lowest id (its
   anchor) and the one with the smallest set. This connects a group of close duplicates of any size with two
   comparisons per member.
4. Group candidates into clusters (the ``camp`` column): the components found so far, plus the unlinked candidates
   around each anchor. If a signature occurs in two clusters, or twice in an unlinked cluster, compare its documents
   in tiles of bounded size.

Bucket sizes are not capped, and each step only prunes pairs that cannot match or are already connected. Shingles are
compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tripmart.llm.batches import (
    Batches,
    RaggedArray,
    map_batches,
    map_groups,
    slice_text_batches,
)
from tripmart.llm.components import connected_components, spanning_forest_edges
from tripmart.llm.shared_hashes import HashRecord, shared_hashes
from tripmart.llm.signatures import PartEnum, shingle_sets
from tripmart.llm.tables import semi_join, select_document_texts, anti_join
from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.scratch import materialize, materialize_with_metrics

# Target weight per tile side. A set's weight is its shingle count plus a fixed overhead, which bounds the set count.
SIDE_WEIGHT = 2**17
SET_WEIGHT = 128

SIZES_SCHEMA = "doc_id long, text_hash long, n_shingles long, digest binary"
SETS_SCHEMA = "doc_id long, shingles array<long>"
ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
CLUSTER_PAIR_COLUMNS = ["left_camp", "right_camp"]


@dataclass(frozen=True)
class _Candidates:
    """Materialized tables: the set ``sizes`` of all documents, the exact duplicates (``copies``) with their
    ``original``, and the candidates' shingle ``sets`` and pruned ``signatures``."""

    sizes: DataFrame
    copies: DataFrame
    sets: DataFrame
    signatures: DataFrame

    @property
    def anchors(self) -> DataFrame:
        aggregations = [
            F.min("first_holder").alias("anchor"),
            F.expr("min(smallest).doc_id AS smallest"),
        ]
        return self.signatures.groupBy("doc_id").agg(*aggregations)


def cluster_near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its component) for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``percent`` percent. Texts are
    split on ASCII whitespace, with A to Z lowercased. A text shorter than ``words`` words forms a single shingle.

    A text that is null or has no words has no shingles and is never linked. A row with a null id is never linked
    either, and its component is null. Duplicate rows each produce an output row. Rows with the same id belong to the
    same component. Empty input returns no rows.
    """
    candidates = _generate_candidates(documents, words, PartEnum(percent))
    initial_components = connected_components(
        candidates.anchors.join(candidates.sets, "doc_id")
        .withColumn(
            "other_id",
            F.expr("explode(array_except(array(anchor, smallest), array(doc_id)))"),
        )
        .join(candidates.sets.toDF("other_id", "size", "other_shingles"), "other_id")
        .withColumn("overlap", F.size(F.array_intersect("shingles", "other_shingles")))
        .where(f"100L * overlap >= {percent} * (n_shingles + size - overlap)")
        .select("doc_id", "other_id")
    )
    linked = initial_components.selectExpr(
        "explode(array(node, component)) AS doc_id",
        "(true AS linked, component AS id) AS camp",
    )
    clusters = (
        linked.union(_initial_clusters(candidates.anchors))
        .groupBy("doc_id")
        .agg(F.max("camp").alias("camp"))
    )
    extra_edges = _compare_clusters(
        candidates,
        clusters,
        partial(_find_tile_spanning_edges, percent=percent),
        "doc_id long, other_id long",
    )
    components = connected_components(
        initial_components.union(extra_edges).union(candidates.copies)
    )
    return candidates.sizes.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).selectExpr("doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id")


def find_similar_pairs(
    documents: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Return similar document pairs as ``doc_id``, a higher ``other_id`` and their ``similarity``.

    Documents with identical sets are represented by the lowest id, and each duplicate gets a single row pairing it
    with that id. All matches between distinct sets are listed, so a large group of near duplicates produces very many
    rows. Null, empty and duplicate rows are handled as in ``cluster_near_duplicates``.
    """
    candidates = _generate_candidates(documents, words, PartEnum(percent))
    schema = "doc_id long, other_id long, similarity double"
    pairs = _compare_clusters(
        candidates,
        _initial_clusters(candidates.anchors),
        partial(_find_tile_pairs, percent=percent),
        schema,
    )
    return pairs.union(
        candidates.copies.selectExpr("original", "doc_id", "1D")
    ).distinct()


def _generate_candidates(
    documents: DataFrame, words: int, scheme: PartEnum
) -> _Candidates:
    if words < 1:
        raise ValueError("A shingle needs at least one word")
    texts = select_document_texts(documents, "xxhash64(text) AS text_hash")
    sizes = map_batches(texts, partial(_compute_set_sizes, words=words), SIZES_SCHEMA)
    sizes, (total_shingles,) = materialize_with_metrics(
        sizes, "coalesce(sum(n_shingles), 0)"
    )
    deduplicated = _DeduplicatedTexts(
        texts.where("doc_id IS NOT NULL"), sizes.where("doc_id IS NOT NULL")
    )

    signature_fn = partial(_compute_signatures, words=words, scheme=scheme)
    sorted_texts = deduplicated.originals().sortWithinPartitions("doc_id", "text")
    shared_signatures = materialize(
        shared_hashes(
            sorted_texts, signature_fn, ["doc_id", "band", "spare"], total_shingles
        )
    )
    candidate_ids = (
        shared_signatures.groupBy("doc_id", "band", "spare")
        .count()
        .where("count > spare")
        .select("doc_id")
    )
    sets = map_batches(
        deduplicated.originals(materialize(candidate_ids)),
        partial(_compute_shingle_sets, words=words),
        SETS_SCHEMA,
    )
    sets = sets.selectExpr("doc_id", "bigint(size(shingles)) AS n_shingles", "shingles")
    sets, (total_shingles,) = materialize_with_metrics(
        sets, "coalesce(sum(n_shingles), 0)"
    )

    # Texts with a common passage can share signatures without being similar. A set can only overlap another in
    # shingles that also occur elsewhere, which gives an upper bound on the size of any matching set.
    shared_counts = (
        shared_hashes(
            sets, _emit_set_elements, ["doc_id", "n_shingles"], total_shingles
        )
        .groupBy("doc_id", "n_shingles")
        .count()
    )
    max_match_size_expr = f"count * {100 + scheme.percent} DIV {scheme.percent} - n_shingles AS largest_partner"
    eligible = shared_counts.where(f"100 * count >= {scheme.percent} * n_shingles")
    eligible = materialize(
        eligible.selectExpr("doc_id", "n_shingles", max_match_size_expr)
    )
    signatures = _prune_signatures(
        shared_signatures.join(broadcast_if_small(eligible), "doc_id")
    )
    return _Candidates(
        sizes,
        deduplicated.copies,
        semi_join(sets, eligible.select("doc_id")),
        signatures,
    )


class _DeduplicatedTexts:
    """Texts deduplicated by shingle set. ``copies`` maps each duplicate's id to its ``original``."""

    def __init__(self, texts: DataFrame, sizes: DataFrame) -> None:
        groups = sizes.where("n_shingles > 0").groupBy("digest")
        groups = groups.agg(F.min("doc_id").alias("original"), F.count("*").alias("n"))
        members = sizes.join(
            broadcast_if_small(materialize(groups.where("n > 1").drop("n"))), "digest"
        )
        duplicates = materialize(
            members.where("doc_id != original").select(*ROW_KEY_COLUMNS, "original")
        )
        self.copies = duplicates.drop("text_hash")
        self._texts = texts
        self._left_out = duplicates.select(ROW_KEY_COLUMNS)
        self._put_back = texts.limit(0)

        # A filter cannot distinguish duplicates of an original's own row, so exclude them all and add one back.
        original_rows = members.where("doc_id = original")
        representatives = original_rows.groupBy("doc_id", "digest").agg(
            F.min("text_hash").alias("text_hash"), F.count("*").alias("n")
        )
        representatives, (count,) = materialize_with_metrics(
            representatives.where("n > 1"), "count(*)"
        )
        if count:
            duplicate_keys = (
                semi_join(original_rows, representatives.select("digest"))
                .select(ROW_KEY_COLUMNS)
                .distinct()
            )
            self._left_out = materialize(self._left_out.union(duplicate_keys))
            self._put_back = materialize(
                semi_join(texts, representatives.select(ROW_KEY_COLUMNS)).distinct()
            )

    def originals(self, ids: DataFrame | None = None) -> DataFrame:
        """Return the deduplicated texts, optionally filtered to a materialized table of ``ids``.

        The id filter is applied first, so only one join processes all texts.
        """
        texts, restored = (
            df if ids is None else semi_join(df, ids)
            for df in (self._texts, self._put_back)
        )
        return anti_join(texts, self._left_out).union(restored).drop("text_hash")


def _prune_signatures(shared_signatures: DataFrame) -> DataFrame:
    """Drop a set's ``spare`` most frequent signatures per band, and those found only in sets too large to match it.

    Each remaining signature carries its lowest document id (``first_holder``) and its ``smallest`` set.
    """
    signature_stats = shared_signatures.groupBy("hash").agg(
        F.expr("count(*) AS holders"),
        F.expr("min(doc_id) AS first_holder"),
        F.expr("min(struct(n_shingles, doc_id)) AS smallest"),
    )
    with_stats = shared_signatures.join(
        materialize(signature_stats.where("holders > 1")), "hash"
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("holders"), "hash"
    )
    ranked = with_stats.withColumn("place", F.dense_rank().over(frequency_window))
    pruned = ranked.where("place > spare AND smallest.n_shingles <= largest_partner")
    return materialize(pruned.select("doc_id", "hash", "first_holder", "smallest"))


def _initial_clusters(anchors: DataFrame) -> DataFrame:
    return anchors.selectExpr("doc_id", "struct(false AS linked, anchor AS id) AS camp")


def _compare_clusters(
    candidates: _Candidates, clusters: DataFrame, compare_fn: Callable, schema: str
) -> DataFrame:
    """Compare each set against the clusters it shares a signature with, splitting large clusters into tiles.

    A signature spans few clusters however many documents have it, because none of their anchors exceeds its
    ``first_holder``.
    """
    signatures = candidates.signatures.join(
        broadcast_if_small(materialize(clusters)), "doc_id"
    )
    signature_clusters = signatures.groupBy("hash").agg(
        F.collect_set("camp").alias("camps"), F.count("*").alias("n")
    )
    unresolved = materialize(
        signature_clusters.where(
            "size(camps) > 1 OR n > 1 AND NOT camps[0].linked"
        ).drop("n")
    )
    candidate_clusters = (
        signatures.join(unresolved, "hash")
        .groupBy("doc_id", "camp")
        .agg(F.collect_set("camps").alias("camps"))
    )
    sides = materialize(
        candidate_clusters.join(candidates.sets.drop("shingles"), "doc_id")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "camp",
            "explode(array_distinct(flatten(camps))) AS rival",
        )
        .where("rival != camp OR NOT camp.linked")
        .selectExpr(
            "doc_id",
            f"least(n_shingles + {SET_WEIGHT}, {SIDE_WEIGHT}) AS weight",
            "least(camp, rival) AS left_camp",
            "greatest(camp, rival) AS right_camp",
            "explode(array_distinct(array(camp <= rival, camp < rival))) AS on_left",
        )
    )
    tile_counts = sides.groupBy(CLUSTER_PAIR_COLUMNS).agg(
        F.expr(
            f"ceil(sum(weight) FILTER (WHERE on_left) / {SIDE_WEIGHT}) AS tile_rows"
        ),
        F.expr(
            f"ceil(sum(weight) FILTER (WHERE NOT on_left) / {SIDE_WEIGHT}) AS tile_columns"
        ),
    )
    tiles = (
        sides.join(broadcast_if_small(materialize(tile_counts)), CLUSTER_PAIR_COLUMNS)
        .join(candidates.sets, "doc_id")
        .withColumn(
            "across",
            F.expr("explode(sequence(0, IF(on_left, tile_columns, tile_rows) - 1))"),
        )
        .selectExpr(
            *CLUSTER_PAIR_COLUMNS,
            "IF(on_left, pmod(xxhash64(doc_id), tile_rows), across) AS tile_row",
            "IF(on_left, across, pmod(xxhash64(doc_id), tile_columns)) AS tile_column",
            "on_left",
            "doc_id",
            "shingles",
        )
        .where("left_camp != right_camp OR tile_row <= tile_column")
    )
    return map_groups(
        tiles, [*CLUSTER_PAIR_COLUMNS, "tile_row", "tile_column"], compare_fn, schema
    )


def _compute_set_sizes(batches: Batches, words: int) -> Batches:
    for batch in slice_text_batches(batches):
        sizes, digests = zip(
            *(
                (len(shingles), xxh3_128_digest(shingles))
                for shingles in shingle_sets(batch["text"], words)
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": sizes,
                "digest": digests,
            }
        )


def _compute_signatures(
    batches: Batches, words: int, scheme: PartEnum
) -> Iterator[HashRecord]:
    for batch in slice_text_batches(batches):
        for doc_id, shingles in zip(
            batch["doc_id"].to_pylist(), shingle_sets(batch["text"], words)
        ):
            for band in scheme.bands(len(shingles)) if len(shingles) else ():
                signatures, n_spare = scheme.signatures(shingles, band)
                yield (doc_id, band, n_spare), signatures


def _compute_shingle_sets(batches: Batches, words: int) -> Batches:
    for batch in slice_text_batches(batches):
        sets = [
            shingles.view(np.int64) for shingles in shingle_sets(batch["text"], words)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": pa.array(sets, pa.list_(pa.int64())),
            }
        )


def _emit_set_elements(batches: Batches) -> Iterator[HashRecord]:
    for batch in batches:
        for doc_id, shingles in zip(
            batch["doc_id"].to_pylist(), RaggedArray.of_lists(batch["shingles"])
        ):
            yield (doc_id, len(shingles)), shingles.view(np.uint64)


def _find_tile_pairs(tile: pa.Table, percent: int) -> pa.Table:
    """Return the tile's pairs that meet the threshold, comparing each left set with all right sets at once."""
    tile = tile.sort_by("on_left")
    ids = tile["doc_id"].to_numpy()
    sets = RaggedArray.of_lists(tile["shingles"])
    n_right = len(ids) - int(tile["on_left"].to_numpy().sum())
    vocabulary, codes = np.unique(sets.values, return_inverse=True)
    sets, sizes, left_mask = (
        RaggedArray(codes, sets.bounds),
        sets.lengths,
        np.zeros(len(vocabulary), np.int32),
    )
    pairs = []
    for left in range(n_right, len(ids)):
        left_mask[sets[left]] = 1
        overlap = np.add.reduceat(
            left_mask[codes[: sets.bounds[n_right]]],
            sets.bounds[:n_right],
            dtype=np.int64,
        )
        left_mask[sets[left]] = 0
        union = sizes[left] + sizes[:n_right] - overlap
        hits = np.flatnonzero(
            (100 * overlap >= percent * union) & (ids[:n_right] != ids[left])
        )
        pairs.append(
            (
                np.minimum(ids[hits], ids[left]),
                np.maximum(ids[hits], ids[left]),
                overlap[hits] / union[hits],
            )
        )
    columns = zip((ids[:0], ids[:0], np.empty(0)), *pairs)
    return pa.table(
        [np.concatenate(column) for column in columns],
        ["doc_id", "other_id", "similarity"],
    )


def _find_tile_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    pairs = _find_tile_pairs(tile, percent)
    return pa.table(
        spanning_forest_edges(pairs["doc_id"].to_numpy(), pairs["other_id"].to_numpy()),
        ["doc_id", "other_id"],
    )
