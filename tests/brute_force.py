"""Brute-force reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

from collections import defaultdict


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def connected_components(edges) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def shortest_paths(edges, origin) -> dict:
    distances, changed = {origin: (0, 0)}, True
    while changed:
        changed = False
        for source, target, length in edges:
            if source in distances:
                candidate = (distances[source][0] + length, distances[source][1] + 1)
                if target not in distances or candidate < distances[target]:
                    distances[target], changed = candidate, True
    return distances


def is_within_one_edit(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def roc_auc(labeled_scores) -> float:
    scores = group_by_key(labeled_scores)
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in scores[True] for neg in scores[False]
    )
    return u_statistic / (len(scores[True]) * len(scores[False]))
