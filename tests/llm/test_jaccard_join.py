from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.brute_force import jaccard_links, compute_components, shingles
from tests.llm.made_up import (
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tripmart.llm import jaccard_join
from tripmart.llm.batches import map_groups
from tripmart.llm.jaccard_join import cluster_near_duplicates, find_similar_pairs
from tripmart.llm.queries import jaccard_classes
from tripmart.llm.shared_hashes import shared_hashes
from tripmart.llm.signatures import PartEnum
from tripmart.llm.tables import read_table
from tripmart.operators import sizing


def edge_case_texts() -> list[str]:
    """Return near-threshold variants, overlapping sliding windows, growing prefixes, boilerplate and short texts."""
    base_words = generate_text(2, 700).split()
    return [
        *(
            replace_random_words(generate_text(1, 130), 0.008 * (i % 6), i)
            for i in range(120)
        ),
        *(" ".join(base_words[start : start + 130]) for start in range(0, 200, 12)),
        *(
            " ".join(base_words[400 : 400 + num_words])
            for num_words in [
                *range(1, 16),
                44,
                54,
                67,
                68,
                84,
                104,
                129,
                131,
                132,
                164,
            ]
        ),
        *(
            f"{generate_text(3, 80)} {generate_text(100 + i, 2 + i % 30)}"
            for i in range(60)
        ),
        *(
            "Tiny TEXT",
            "tiny\ttext ",
            "tiny text!",
            "É a",
            "é a",
            "a\xa0b",
            "a b",
            "la " * 50,
            "la " * 9,
        ),
        replace_random_words(generate_text(9004, 30_000), 0.02, 1),
    ]


def brute_force_components(rows: list[tuple]) -> Counter:
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    component_ids = compute_components(
        jaccard_links(
            {
                i: shingle_set
                for i, shingle_set in shingle_sets.items()
                if i is not None
            },
            80,
        )
    )
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), component_ids.get(doc_id, doc_id))
        for doc_id, _ in rows
    )


@settings(max_examples=300, deadline=None)
@given(
    common=st.integers(1, 600),
    split=st.floats(0, 1),
    shape=st.sampled_from([(80, 3, 1), (50, 4, 2), (95, 1, 0), (100, 2, 1)]),
    seed=st.integers(0, 99),
)
def test_signature_overlap_exceeds_slack_for_sets_at_threshold(
    common, split, shape, seed
):
    scheme = PartEnum(*shape)
    num_differences = common * 100 // scheme.percent - common
    elements = np.random.default_rng(seed).integers(
        0, 2**64, common + num_differences, np.uint64
    )
    left_set = elements[: common + round(split * num_differences)]
    right_set = elements[round(split * num_differences) :]
    band = min(len(left_set), len(right_set)).bit_length()
    assert band in scheme.bands(len(left_set)) and band in scheme.bands(len(right_set))
    (left_signatures, left_slack), (right_signatures, right_slack) = scheme.signatures(
        left_set, band
    ), scheme.signatures(right_set, band)
    assert len(np.intersect1d(left_signatures, right_signatures)) > max(
        left_slack, right_slack
    )


def test_skewed_hash_is_spread_across_partitions_without_losing_rows(spark):
    def generate_hashes(batches):
        for batch in batches:
            for row_id in batch["id"].to_pylist():
                yield (row_id,), np.array(
                    [7, 1000 + row_id] if row_id <= 700 else [1000 + row_id], np.uint64
                )

    shared_df = shared_hashes(
        spark.range(800, numPartitions=8), generate_hashes, ["number"], 0
    )
    rows = shared_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.number, row.hash) for row in rows) == [
        (row_id, 7) for row_id in range(701)
    ]
    assert len({row.task for row in rows}) > 2


def test_clusters_match_brute_force_on_large_corpus_code_paths(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SIDE_WEIGHT", 4000)
    monkeypatch.setattr("tripmart.llm.shared_hashes.HASHES_PER_BUCKET", 2000)
    monkeypatch.setattr("tripmart.llm.shared_hashes.MAX_SHUFFLED_BUCKETS", 3)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    texts = edge_case_texts()
    rows = [
        *zip(random.Random(0).sample(range(len(texts)), len(texts)), texts),
        *edge_case_rows(),
    ]
    assert Counter(
        map(tuple, cluster_near_duplicates(documents(spark, rows)).collect())
    ) == brute_force_components(rows)


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (2, 60)])
def test_finds_all_similar_pairs_of_distinct_sets(spark, words, percent):
    shingle_sets = {
        doc_id: shingles(text, words) for doc_id, text in enumerate(edge_case_texts())
    }
    min_id_by_set = {
        frozenset(shingle_set): doc_id
        for doc_id, shingle_set in reversed(shingle_sets.items())
    }
    expected = jaccard_links(
        {doc_id: shingle_sets[doc_id] for doc_id in min_id_by_set.values()}, percent
    )
    expected |= {
        (min_id_by_set[frozenset(shingle_set)], i): 1.0
        for i, shingle_set in shingle_sets.items()
        if min_id_by_set[frozenset(shingle_set)] != i
    }
    pairs = find_similar_pairs(
        documents(spark, enumerate(edge_case_texts())), words, percent
    ).collect()
    assert {
        (left, right): similarity for left, right, similarity in pairs
    } == expected and len(pairs) == len(expected)


def test_clusters_texts_with_shared_passage_without_pairwise_comparison(
    spark, monkeypatch
):
    def map_groups_expecting_no_tiles(tiles_df, *args):
        assert tiles_df.isEmpty()
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_expecting_no_tiles)
    suffixes = [
        " ".join(f"own{doc_id}.{word_index}" for word_index in range(30 - doc_id % 30))
        for doc_id in range(900)
    ]
    rows = [
        (doc_id, f"{generate_text(1, 84)} {suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]
    assert Counter(
        map(tuple, cluster_near_duplicates(documents(spark, rows)).collect())
    ) == brute_force_components(rows)


def test_rows_with_same_doc_id_get_same_cluster(spark):
    rows = [
        (5, generate_text(1, 90)),
        (5, generate_text(2, 90)),
        (3, generate_text(1, 90)),
        (8, generate_text(2, 91)),
        (9, generate_text(3, 90)),
    ]
    actual = (
        cluster_near_duplicates(documents(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(actual) == [(3, 3), (5, 3), (5, 3), (8, 3), (9, 9)]


def test_deduplicates_rows_before_comparison(spark):
    text = generate_text(1, 90)
    rows = (
        [(1, text)] * 300
        + [(1, f" {text}")] * 30
        + [(2, generate_text(1, 91))] * 40
        + [(3, text)] * 2
        + [(None, text)] * 2
    )
    candidates = jaccard_join._generate_candidates(
        documents(spark, rows), 5, PartEnum()
    )
    assert sorted(row.doc_id for row in candidates.sets.collect()) == [1, 2]
    assert sorted(find_similar_pairs(documents(spark, rows)).collect()) == [
        (1, 2, 86 / 87),
        (1, 3, 1.0),
    ]


def test_jaccard_classes_query_matches_brute_force(spark, usual_tables):
    rows = (
        read_table(spark, usual_tables, "documents").select("doc_id", "text").collect()
    )
    assert Counter(
        map(tuple, jaccard_classes(spark, usual_tables).collect())
    ) == brute_force_components(rows)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
