from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.brute_force import compute_components
from tests.llm.made_up import table
from tripmart.llm import grid_join
from tripmart.llm.grid_join import near_duplicate_vectors
from tripmart.llm.queries import embedding_duplicates
from tripmart.llm.tables import read_table


def brute_force_duplicates(rows: list[tuple], min_cosine: float = 0.95) -> Counter:
    edges, degrees = [], Counter()
    for dimension in {len(vector or ()) for _, vector in rows}:
        valid_indices = [
            index
            for index, (vec_id, vector) in enumerate(rows)
            if vec_id is not None
            and vector
            and len(vector) == dimension
            and None not in vector
            if any(vector) and all(map(math.isfinite, vector))
        ]
        unit_vectors = np.array(
            [
                np.divide(rows[index][1], math.hypot(*rows[index][1]))
                for index in valid_indices
            ]
        )
        for left, right in (
            np.argwhere(unit_vectors @ unit_vectors.T >= min_cosine)
            if valid_indices
            else ()
        ):
            edges.append((rows[valid_indices[left]][0], rows[valid_indices[right]][0]))
            degrees[valid_indices[left]] += left != right
    component_ids = compute_components(edges)
    return Counter(
        (i, degrees[index], component_ids.get(i, i), component_ids.get(i, i) == i)
        for index, (i, _) in enumerate(rows)
    )


def test_edge_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 12))
    vectors = (
        centroids[rng.integers(40, size=700)] + rng.normal(size=(700, 12)) * 0.27
    ).tolist()
    vectors += [vectors[0]] * 150 + [
        [3 * x for x in vectors[1]],
        [1e200 * x for x in vectors[2]],
        vectors[3][:11],
    ]
    vectors += [
        None,
        [],
        [0.0] * 12,
        [0.0] * 12,
        [-0.0],
        [2.0],
        [5.0],
        [-1.0],
        [*vectors[4], 0.0],
    ]
    vectors += 2 * [
        [*vectors[5][:11], invalid_value]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    rows = [
        *zip(rng.permutation(len(vectors)).tolist(), vectors),
        (None, vectors[6]),
        *[(5000, [1.0, 2.0])] * 2,
    ]
    result_df = near_duplicate_vectors(
        table(spark, rows, "vec_id long, embedding array<double>"), block_vectors=40
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_duplicates(rows)


def test_prunes_distant_blocks_and_leaves_without_losing_matches(spark):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate(
            (rng.normal(size=(3000, 3)) @ rng.normal(size=(3, 24)))
            .astype(np.float32)
            .tolist()
        )
    )
    vectors_df = table(spark, rows, "vec_id long, embedding array<float>")
    result_df = near_duplicate_vectors(vectors_df, 0.9995, block_vectors=1000)
    assert Counter(map(tuple, result_df.collect())) == brute_force_duplicates(
        rows, 0.9995
    )

    ranked_df = grid_join._rank_by_grid_cell(
        vectors_df.selectExpr("vec_id AS node", "embedding"), 0.03
    )
    block_pairs_df = grid_join._find_candidate_block_pairs(
        ranked_df.withColumn("block", F.expr("rank DIV 10")), 300, 0.03
    )
    assert 300 <= block_pairs_df.count() < 0.05 * 300**2 / 2


def test_resolves_borderline_pairs_in_double_precision(spark):
    rng, vectors = np.random.default_rng(2), []
    for i in range(400):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
        cosine = 0.95 + (1e-12 if i % 2 else -1e-12)
        vectors += [
            base.tolist(),
            (cosine * base + math.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
    result_df = near_duplicate_vectors(
        table(spark, enumerate(vectors), "vec_id long, embedding array<double>")
    )
    assert [row.n_links for row in result_df.orderBy("vec_id").collect()] == [
        0,
        0,
        1,
        1,
    ] * 200


def test_block_size_scales_with_row_count_up_to_task_limit():
    block_sizes = [
        grid_join._choose_block_size(num_vectors, 64, cores=8)
        for num_vectors in (0, 12_000, 120_000, 10**9, 10**12)
    ]
    assert block_sizes[:3] == [grid_join.LEAF_SIZE, 2_000, 20_000]
    assert block_sizes[3] == block_sizes[4] <= grid_join.MAX_BLOCK_ELEMENTS / 64


def test_embedding_duplicates_query_matches_brute_force(spark, usual_tables):
    rows = (
        read_table(spark, usual_tables, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert Counter(
        map(tuple, embedding_duplicates(spark, usual_tables).collect())
    ) == brute_force_duplicates(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(
            table(spark, [], "vec_id long, embedding array<float>")
        ).collect()
        == []
    )
