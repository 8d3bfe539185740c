"""Near-duplicate vector detection with the epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity ``c`` are ``sqrt(2 - 2 c)`` apart, and projection never increases that distance.
Vectors are therefore sorted by their cell in a grid of that width over the leading principal axes. Two intervals of
the sorted sequence are joined by recursive splitting, pruning any pair whose bounding boxes are too far apart.
Spark splits the sequence down to blocks, and the recursion continues inside the task that handles each block pair.

The result is exact. The speedup depends on the data: the more the variance is concentrated in a few axes, the more
pairs are pruned. For isotropic data, nearly all block pairs are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import (
    Batches,
    RaggedArray,
    map_batches,
    map_groups,
    sum_arrays,
)
from tripmart.llm.components import connected_components, spanning_forest_edges
from tripmart.llm.ranking import with_global_rank
from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.scratch import materialize, materialize_with_metrics

GRID_AXES = 8
BOUNDING_BOX_AGGS = (("min", "low"), ("max", "high"))

# Spark splits each interval into FAN_OUT parts per level. Within a task, bisection stops at LEAF_SIZE vectors.
FAN_OUT = 16
LEAF_SIZE = 512

# A vector is shuffled once per nearby block, so prefer large blocks. Their size is capped by MAX_BLOCK_ELEMENTS to
# bound task memory, and by the need for BLOCK_PAIRS_PER_CORE block pairs per core to maintain parallelism.
MAX_BLOCK_ELEMENTS = 2**21
BLOCK_PAIRS_PER_CORE = 2

# Added to epsilon so that rounding error in the projection cannot prune a pair exactly at the threshold.
ROUNDING_MARGIN = 1e-6

# Spark orders NaN above infinity, so array_max also detects NaN.
VALID_EMBEDDING_SQL = """
    vec_id IS NOT NULL AND size(array_compact(embedding)) = size(embedding)
    AND greatest(abs(array_max(embedding)), abs(array_min(embedding))) NOT IN (0, double('inf'), double('nan'))
"""
EMBEDDING_DIGEST_SQL = (
    "struct(xxhash64(embedding) AS high, xxhash64(size(embedding), embedding) AS low)"
)


def near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.95, block_vectors: int | None = None
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest ID in its connected component) and ``kept``, which is true for that smallest ID.

    Identical vectors are deduplicated before comparison and weighted by their count. Each task holds two blocks of
    ``block_vectors`` vectors, by default sized to fit its memory, and returns match counts and a spanning forest
    instead of the matching pairs.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, match nothing. Rows with a
    null ID also match nothing; they are kept, with a null component. Vectors of different dimensions never match.
    Duplicate rows match each other. Empty input returns an empty DataFrame.
    """
    if not -1 <= min_cosine <= 1 or block_vectors is not None and block_vectors < 1:
        raise ValueError(
            "The cosine must lie between -1 and 1, and a block cannot be empty"
        )
    epsilon = math.sqrt(2 - 2 * min_cosine) + ROUNDING_MARGIN
    input_df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    by_embedding = input_df.where(VALID_EMBEDDING_SQL).groupBy("embedding")
    vectors = by_embedding.agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    vectors, (num_vectors, max_dim) = materialize_with_metrics(
        vectors, "count(*)", "coalesce(max(size(embedding)), 1)"
    )
    block_vectors = block_vectors or _choose_block_size(
        num_vectors, max_dim, input_df.sparkSession.sparkContext.defaultParallelism
    )
    ranked = _rank_by_grid_cell(vectors, epsilon).withColumn(
        "block", F.expr(f"rank DIV {block_vectors}")
    )

    block_pairs = _find_candidate_block_pairs(
        ranked, -(-num_vectors // block_vectors), epsilon
    )
    tile_blocks = materialize(
        block_pairs.withColumn("block", F.expr("explode(array_distinct(array(a, b)))"))
    )
    tiles = ranked.join(broadcast_if_small(tile_blocks), "block")
    compare = partial(_compare_blocks, min_cosine=min_cosine, epsilon=epsilon)
    matches = materialize(
        map_groups(
            tiles, ["a", "b"], compare, "rank long, node long, links long, partner long"
        )
    )

    results = (
        ranked.join(
            matches.groupBy("rank").agg(F.sum("links").alias("links")), "rank", "left"
        )
        .join(connected_components(matches.select("node", "partner")), "node", "left")
        .selectExpr(
            f"{EMBEDDING_DIGEST_SQL} AS digest",
            "copies - 1 + nvl(links, 0) AS links",
            "nvl(component, node) AS lowest",
        )
    )
    return (
        input_df.selectExpr(
            "vec_id", f"IF(vec_id IS NOT NULL, {EMBEDDING_DIGEST_SQL}, NULL) AS digest"
        )
        .join(materialize(results), "digest", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(lowest, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _choose_block_size(num_vectors: int, dim: int, cores: int) -> int:
    parallelism_limit = -(
        -num_vectors // math.ceil(math.sqrt(2 * BLOCK_PAIRS_PER_CORE * cores))
    )
    return max(
        min(parallelism_limit, MAX_BLOCK_ELEMENTS // (dim + GRID_AXES)), LEAF_SIZE
    )


def _rank_by_grid_cell(vectors: DataFrame, epsilon: float) -> DataFrame:
    """Add each vector's ``position`` on the principal axes and its global ``rank`` in grid cell order."""
    schema = (
        ", ".join(f"{name} {dtype}" for name, dtype in vectors.dtypes)
        + ", position array<double>"
    )
    projected = map_batches(
        vectors,
        partial(_project_vectors, axes=_compute_principal_axes(vectors)),
        schema,
    )
    cells = [
        F.floor(F.col("position")[axis] / epsilon) for axis in range(GRID_AXES + 1)
    ]
    return with_global_rank(projected, *cells, F.col("position")[1], "node")


def _compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Run PCA on the normalized vectors of the most common dimension and return the leading axes as columns.

    The result is zero-padded if there are fewer than ``GRID_AXES`` axes.
    """
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dim, count = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 1)

    def compute_moment_sums(batches: Batches) -> Iterator[np.ndarray]:
        for batch in filter(len, batches):
            unit_vectors = _to_unit_vectors(
                RaggedArray.of_lists(batch["embedding"]), np.arange(len(batch))
            )
            yield np.vstack([unit_vectors.sum(axis=0), unit_vectors.T @ unit_vectors])

    common_dim_df = vectors.select("embedding").where(F.size("embedding") == dim)
    moments = sum_arrays(common_dim_df, compute_moment_sums, (dim + 1, dim)) / count
    axes = np.linalg.eigh(moments[1:] - np.outer(moments[0], moments[0])).eigenvectors[
        :, ::-1
    ]
    return np.pad(axes, ((0, 0), (0, GRID_AXES)))[:, :GRID_AXES]


def _find_candidate_block_pairs(
    ranked: DataFrame, num_blocks: int, epsilon: float
) -> DataFrame:
    """Return the block pairs (``a <= b``) that may contain a match, pruning top-down by bounding box distance."""
    axes = range(GRID_AXES + 1)
    box_aggs = [
        F.array(*(F.expr(f"{agg}({side}[{axis}])") for axis in axes)).alias(side)
        for agg, side in BOUNDING_BOX_AGGS
    ]
    points = ranked.selectExpr("block", "position AS low", "position AS high")
    block_boxes = materialize(points.groupBy("block").agg(*box_aggs))
    squared_distance = " + ".join(
        f"pow(greatest(0, low_a[{i}] - high_b[{i}], low_b[{i}] - high_a[{i}]), 2)"
        for i in axes
    )

    span = 1
    while span * FAN_OUT < num_blocks:
        span *= FAN_OUT
    pairs = ranked.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS a", "id AS b"
    )
    while span:
        boxes = (
            block_boxes.groupBy(F.expr(f"block DIV {span}")).agg(*box_aggs)
            if span > 1
            else block_boxes
        )
        for side in "ab":
            children = F.expr(
                f"explode(sequence({side} * {FAN_OUT}, {side} * {FAN_OUT} + {FAN_OUT - 1}))"
            )
            pairs = pairs.withColumn(side, children).join(
                boxes.toDF(side, f"low_{side}", f"high_{side}"), side
            )
        pairs = pairs.where(f"a <= b AND {squared_distance} <= {epsilon**2}D").select(
            "a", "b"
        )
        span //= FAN_OUT
    return pairs


def _project_vectors(batches: Batches, axes: np.ndarray) -> Batches:
    """Append a ``position`` column with each normalized vector's projection onto ``axes``.

    An extra first coordinate holds a multiple of the dimension, so vectors of different dimensions are always more
    than epsilon apart.
    """
    for batch in filter(len, batches):
        vectors = RaggedArray.of_lists(batch["embedding"])
        positions = np.empty((len(batch), GRID_AXES + 1))
        positions[:, 0] = 3 * vectors.lengths
        for dim in np.unique(vectors.lengths):
            rows = np.flatnonzero(vectors.lengths == dim)
            positions[rows, 1:] = (
                _to_unit_vectors(vectors, rows)[:, : len(axes)] @ axes[:dim]
            )
        offsets = np.arange(0, positions.size + 1, GRID_AXES + 1, dtype=np.int32)
        yield batch.append_column(
            "position", pa.ListArray.from_arrays(offsets, positions.ravel())
        )


def _compare_blocks(tile: pa.Table, min_cosine: float, epsilon: float) -> pa.Table:
    """Return the match count and spanning forest root (``partner``) of each matched vector in a block pair.

    Matches between already connected vectors are only counted, which keeps dense clusters cheap.
    """
    tile = tile.sort_by("rank")
    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    parents = np.arange(len(tile))
    for left, right, is_match in _match_leaf_pairs(tile, min_cosine, epsilon):
        match_counts[left] += is_match @ copies[right]
        match_counts[right] += copies[left] @ is_match
        left_idx, right_idx = (
            is_match & (parents[left, None] != parents[right])
        ).nonzero()
        if len(left_idx):
            members, roots = spanning_forest_edges(
                parents[left[left_idx]], parents[right[right_idx]]
            )
            parents[members] = roots
            parents = parents[parents]
    columns = {
        "rank": tile["rank"],
        "node": tile["node"],
        "links": match_counts,
        "partner": tile["node"].take(parents),
    }
    return pa.table(columns).filter(match_counts > 0)


def _match_leaf_pairs(
    tile: pa.Table, min_cosine: float, epsilon: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield left row indices, right row indices and their boolean match matrix. Each match is reported only once.

    Rows are prefiltered in single precision, with a margin above the worst-case rounding error, and then verified
    in double precision.
    """
    vectors = RaggedArray.of_lists(tile["embedding"])
    blocks = tile["block"].to_numpy()
    positions = RaggedArray.of_lists(tile["position"]).values.reshape(len(tile), -1)
    for dim in np.unique(vectors.lengths):
        rows = np.flatnonzero(vectors.lengths == dim)
        unit_f64 = _to_unit_vectors(vectors, rows)
        unit_f32 = unit_f64.astype(np.float32)
        prefilter_threshold = min_cosine - (dim + 4) * 2.0**-23
        block_ranges = (
            range(*np.searchsorted(blocks[rows], tile[side][0].as_py() + np.arange(2)))
            for side in "ab"
        )
        for left_leaf, right_leaf in _find_candidate_leaf_pairs(
            cache(partial(_bounding_box, positions[rows])), *block_ranges, epsilon
        ):
            cosines = (
                unit_f32[left_leaf.start : left_leaf.stop]
                @ unit_f32[right_leaf.start : right_leaf.stop].T
            )
            left = np.flatnonzero(cosines.max(axis=1) >= prefilter_threshold)
            if len(left):
                right = np.flatnonzero(cosines[left].max(axis=0) >= prefilter_threshold)
                left = left + left_leaf.start
                right = right + right_leaf.start
                yield rows[left], rows[right], (
                    unit_f64[left] @ unit_f64[right].T >= min_cosine
                ) & (left[:, None] < right)


def _find_candidate_leaf_pairs(
    get_box: Callable[[range], tuple[np.ndarray, np.ndarray]],
    left: range,
    right: range,
    epsilon: float,
) -> Iterator[tuple[range, range]]:
    """Recursively bisect two intervals and yield the leaf pairs that may contain a match.

    The initial intervals must be identical, or ``left`` must precede ``right``.
    """
    if not left or not right or left[0] > right[-1]:
        return
    (left_low, left_high), (right_low, right_high) = get_box(left), get_box(right)
    if (
        np.linalg.norm(np.maximum(left_low - right_high, right_low - left_high).clip(0))
        > epsilon
    ):
        return
    if max(len(left), len(right)) <= LEAF_SIZE:
        yield left, right
    elif len(left) >= len(right):
        for half in _split_interval(left):
            yield from _find_candidate_leaf_pairs(get_box, half, right, epsilon)
    else:
        for half in _split_interval(right):
            yield from _find_candidate_leaf_pairs(get_box, left, half, epsilon)


def _bounding_box(
    positions: np.ndarray, interval: range
) -> tuple[np.ndarray, np.ndarray]:
    points = positions[interval.start : interval.stop]
    return points.min(axis=0), points.max(axis=0)


def _split_interval(interval: range) -> tuple[range, range]:
    return interval[: len(interval) // 2], interval[len(interval) // 2 :]


def _to_unit_vectors(vectors: RaggedArray, rows: np.ndarray) -> np.ndarray:
    """L2-normalize the given rows, which must all have the same dimension.

    Scaling by the maximum absolute value first prevents overflow when squaring.
    """
    matrix = vectors.values[
        vectors.bounds[rows, None] + np.arange(len(vectors[rows[0]]))
    ].astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
