from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.made_up import documents, edge_case_rows, generate_text
from tripmart.llm import best_fit
from tripmart.llm.queries import best_fit_shards
from tripmart.llm.sharding import assign_shards

ROWS = [
    (doc_id, generate_text(doc_id % 120, 5 + doc_id % 120)) for doc_id in range(200)
]
SIZES = st.lists(st.integers(1, 120), max_size=150)


def naive_best_fit(sizes: list[int], capacity: int) -> list[int]:
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        _, bin_id = min(
            ((free, i) for i, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (bin_id == len(free_space))
        free_space[bin_id] -= size
        assignments.append(bin_id)
    return assignments


def get_shard_sizes(rows: list) -> list[int]:
    return [
        sum(row.size for row in rows if row.shard == shard)
        for shard in range(max(row.shard for row in rows) + 1)
    ]


@settings(deadline=None)
@given(SIZES, st.integers(1, 200))
def test_histogram_best_fit_matches_naive_implementation(sizes, capacity):
    placements = best_fit.best_fit_decreasing(
        sorted(Counter(sizes).items(), reverse=True), capacity
    )
    assert [
        bin_id for _, count, bin_id in placements for _ in range(count)
    ] == naive_best_fit(sizes, capacity)


@settings(deadline=None)
@given(SIZES, st.integers(1, 20))
def test_min_capacity_fits_all_items(sizes, num_bins):
    capacity = best_fit.find_min_capacity(
        sorted(Counter(sizes).items(), reverse=True), num_bins
    )
    assert all(bin_id < num_bins for bin_id in naive_best_fit(sizes, capacity))


def test_bin_tree_stays_balanced():
    tree = None
    for free_space in range(4096):
        tree = best_fit._insert(tree, (free_space, free_space))
    assert tree.height <= 13
    for _ in range(4032):
        _, tree = best_fit._pop_ceiling(tree, (30, 0))
    assert tree.height <= 8


def test_each_row_gets_one_slot_and_duplicates_share_a_shard(spark):
    rows = (
        ROWS
        + edge_case_rows()
        + [(1000 + i, generate_text(1, 100)) for i in range(100)]
    )
    assigned = assign_shards(documents(spark, rows), capacity=6000).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in assigned) == Counter(
        (i, len(text) + 1, zlib.crc32(text)) for i, text in contents
    )

    slots_by_shard = defaultdict(list)
    for row in assigned:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.text_crc32, row.shard) for row in assigned}) == len(
        {text for _, text in contents}
    )

    sizes = sorted(
        (
            (len(text) + 1) * n
            for text, n in Counter(text for _, text in contents).items()
        ),
        reverse=True,
    )
    expected = Counter()
    for size, shard in zip(sizes, naive_best_fit(sizes, 6000)):
        expected[shard] += size
    assert get_shard_sizes(assigned) == [expected[shard] for shard in sorted(expected)]


def test_shard_assignment_is_independent_of_row_order(spark):
    assert_same_rows(
        *(
            assign_shards(documents(spark, rows), shards=5)
            for rows in (ROWS, ROWS[::-1])
        )
    )


def test_corpus_is_balanced_across_sixteen_shards(spark, usual_tables):
    sizes = get_shard_sizes(best_fit_shards(spark, usual_tables).collect())
    assert len(sizes) == 16 and max(sizes) < 1.005 * min(sizes)


def test_empty_input_returns_no_rows_and_exactly_one_limit_is_required(spark):
    assert assign_shards(documents(spark, []), shards=16).collect() == []
    for limits in ({}, {"shards": 0}, {"shards": 2, "capacity": 10}):
        with pytest.raises(ValueError):
            assign_shards(documents(spark, []), **limits)
