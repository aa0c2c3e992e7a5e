"""T-occurrence search using DivideSkip (Li, Lu and Lu, 2008), over the sets within a single task."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# The paper's coefficient for weighing the cost of probing long lists against that of merging short ones.
PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each element to a sorted posting list of set ids. A set is an array of distinct integers."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sets = len(sets)
        self._elements, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
        # Store all postings in one sorted array as list_id * len(sets) + set_id. A sentinel keeps probes in bounds.
        self._postings = np.sort(
            np.append(list_ids * len(sets) + set_ids, np.iinfo(np.int64).max)
        )

    def search(self, query: np.ndarray, min_overlaps: np.ndarray) -> Iterator[int]:
        """Yield the ids of sets sharing at least `min_overlaps[set_id]` elements with `query`. 0 excludes a set.

        A set in T of the query's posting lists occurs at least T - L times outside the L longest. So only the short
        lists are merged, and the long ones are probed by binary search for the few remaining candidates.
        """
        candidate_ids = np.flatnonzero(min_overlaps)
        if not len(candidate_ids):
            return
        threshold = int(min_overlaps[candidate_ids].min())
        list_ids = np.minimum(
            np.searchsorted(self._elements, query), len(self._elements) - 1
        )
        bases = list_ids[self._elements[list_ids] == query] * self._sets
        starts = np.searchsorted(self._postings, bases + candidate_ids[0])
        lengths = (
            np.searchsorted(self._postings, bases + candidate_ids[-1], "right") - starts
        )
        longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        if len(longest_first) < threshold:
            return

        num_long_lists = min(
            threshold - 1, int(threshold / (PROBE_COST * math.log2(lengths.max()) + 1))
        )
        long_bases = np.sort(bases[longest_first[:num_long_lists]])
        short_indices = longest_first[num_long_lists:]
        short_lists = self._holders(
            starts[short_indices], lengths[short_indices], min_overlaps > 0
        )
        for set_id, overlap in merge_skip(short_lists, threshold - num_long_lists):
            if overlap + num_long_lists >= min_overlaps[set_id]:
                probes = long_bases + set_id
                overlap += np.count_nonzero(
                    self._postings[self._postings.searchsorted(probes)] == probes
                )
                if overlap >= min_overlaps[set_id]:
                    yield set_id

    def _holders(
        self, starts: np.ndarray, lengths: np.ndarray, is_candidate: np.ndarray
    ) -> list[list[int]]:
        """Return the candidate set ids in each of the given posting list ranges."""
        ends = np.cumsum(lengths)
        set_ids = (
            self._postings[
                np.repeat(starts + lengths - ends, lengths) + np.arange(ends[-1])
            ]
            % self._sets
        )
        mask = is_candidate[set_ids]
        offsets = [0, *np.cumsum(mask)[ends - 1].tolist()]
        candidate_ids = set_ids[mask].tolist()
        return [candidate_ids[start:end] for start, end in zip(offsets, offsets[1:])]


def merge_skip(
    posting_lists: Sequence[list[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for each value that occurs in at least `threshold` of the ascending `posting_lists`.

    If the minimum misses the threshold, so does every value below the heap's `threshold`-th smallest. The lists
    before that entry skip forward to its value by binary search.
    """
    heap = [
        (values[0], list_index, 0)
        for list_index, values in enumerate(posting_lists)
        if values
    ]
    heapify(heap)
    while len(heap) >= threshold:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_index, position in popped:
            values = posting_lists[list_index]
            position = bisect_left(values, target, position)
            if position < len(values):
                heappush(heap, (values[position], list_index, position))
