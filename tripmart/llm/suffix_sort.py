"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the suffixes within a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

KEY_BYTES = 8
SHALLOW_DEPTH = 16


def suffix_array(suffixes: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes that sort `suffixes`, and each one's longest common prefix (LCP) length with its predecessor.

    Multikey quicksort orders the suffixes by their first SHALLOW_DEPTH bytes. Those still tied are likely to share
    long prefixes, which is quicksort's worst case, so each tied group is sorted with a blind trie instead.
    """
    order: list[int] = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= SHALLOW_DEPTH:
            order += _blind_trie_sort(suffixes, group)
        else:
            next_depth = depth + KEY_BYTES
            keys = [suffixes[index][depth:next_depth] for index in group]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(group, keys):
                (less if key < pivot else greater if key > pivot else equal).append(
                    index
                )
            stack += [(greater, depth), (equal, next_depth), (less, depth)]
    lcp = [
        _common_prefix_length(suffixes[previous], suffixes[current])
        for previous, current in zip(order, order[1:])
    ]
    return np.array(order, np.int64), np.array([0, *lcp][: len(order)], np.int64)


def _blind_trie_sort(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    """Sort the suffix indexes in `group` with a blind trie, using one full comparison per suffix.

    An internal node is (depth, children keyed by their byte at that depth) and does not store the skipped bytes. A
    leaf lists the indexes of identical suffixes. Any leaf reached by a lookup shares the longest prefix with the
    suffix being inserted.
    """
    root = {b"": [group[0]]}
    for index in group[1:]:
        suffix, node = suffixes[index], root[b""]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(suffix[depth : depth + 1]) or next(
                iter(children.values())
            )
        leaf_suffix = suffixes[node[0]]
        if leaf_suffix == suffix:
            node.append(index)
            continue
        branch_depth = _common_prefix_length(suffix, leaf_suffix)
        siblings, byte = root, b""
        while isinstance(node := siblings[byte], tuple) and node[0] < branch_depth:
            siblings, byte = node[1], suffix[node[0] : node[0] + 1]
        if not isinstance(node, tuple) or node[0] > branch_depth:
            node = siblings[byte] = (
                branch_depth,
                {leaf_suffix[branch_depth : branch_depth + 1]: node},
            )
        node[1][suffix[branch_depth : branch_depth + 1]] = [index]

    order, stack = [], [root[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def _common_prefix_length(first: bytes, second: bytes) -> int:
    length = min(len(first), len(second))
    difference = int.from_bytes(first[:length], "big") ^ int.from_bytes(
        second[:length], "big"
    )
    return length - (difference.bit_length() + 7) // 8
