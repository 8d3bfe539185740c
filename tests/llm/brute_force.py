"""Brute-force reference implementations of the similarity joins."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable


def compute_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    neighbours, component_ids = defaultdict(list), {}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def jaccard_links(sets: dict[int, set], percent: int) -> dict[tuple[int, int], float]:
    similarities = {}
    for left_id, left_set in sets.items():
        for right_id, right_set in sets.items():
            if left_id < right_id and 100 * min(
                len(left_set), len(right_set)
            ) >= percent * max(len(left_set), len(right_set), 1):
                intersection_size = len(left_set & right_set)
                if 100 * intersection_size >= percent * (
                    union_size := len(left_set) + len(right_set) - intersection_size
                ):
                    similarities[left_id, right_id] = intersection_size / union_size
    return similarities
