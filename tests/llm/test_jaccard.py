import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents_df,
    groups_by_brute_force,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support.compare import collect_rows
from tests.support.fixtures import sample_dir
from tripmart.llm.divide_skip import InvertedIndex, merge_skip
from tripmart.llm.jaccard import Similarity, drop_near_duplicates, similarity_groups
from tripmart.llm.queries import close_copy_groups

SETS = st.lists(
    st.sets(st.integers(-5, 25), min_size=1).map(sorted), min_size=1, max_size=12
)


@settings(deadline=None, database=None)
@given(SETS, st.integers(1, 6))
def test_merge_skip_finds_all_frequent_values(lists, threshold):
    counts = Counter(value for values in lists for value in values)
    assert list(merge_skip(lists, threshold)) == sorted(
        item for item in counts.items() if item[1] >= threshold
    )


@settings(deadline=None, database=None)
@given(SETS, st.sets(st.integers(-9, 30), min_size=1), st.randoms())
def test_index_search_returns_exactly_the_sets_with_required_overlap(sets, query, rng):
    min_overlaps = np.array([rng.randrange(7) for _ in sets])
    result = InvertedIndex([np.array(values) for values in sets]).search(
        np.array(sorted(query)), min_overlaps
    )
    assert list(result) == [
        i
        for i, values in enumerate(sets)
        if 0 < min_overlaps[i] <= len(query & {*values})
    ]


def make_near_duplicate_texts(seed):
    """Generate a large cluster near the threshold, small clusters, a transitive chain, and texts sharing a passage."""
    rng = random.Random(seed)

    def apply_edits(base, num_edits):
        edited = list(base)
        for _ in range(num_edits):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2), "xy")
        return edited

    cluster_base = words(rng, 90)
    chain = words(rng, 120)
    passage = words(rng, 40)
    texts = [apply_edits(cluster_base, rng.randrange(7)) for _ in range(70)]
    for length in (1, 2, 4, 9, 30, 60, 200):
        base = words(rng, length)
        texts += [apply_edits(base, rng.randrange(2)) for _ in range(4)]
    texts += [chain[i : i + 60] for i in range(0, 60, 2)]
    texts += [passage + words(rng, rng.randrange(12)) for _ in range(30)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    ("size", "threshold", "tile_sets"), [(3, "0.9", 512), (5, "0.8", 6), (1, "0.5", 20)]
)
def test_groups_match_brute_force_for_any_tile_size(spark, size, threshold, tile_sets):
    texts = make_near_duplicate_texts(size)
    result = similarity_groups(
        make_documents_df(spark, texts), Similarity(size, float(threshold)), tile_sets
    )
    assert collect_rows(result) == [
        (i, *row[:2])
        for i, row in enumerate(groups_by_brute_force(texts, size, threshold))
    ]


def test_link_counts_match_brute_force(spark, no_broadcast):
    texts = [*make_near_duplicate_texts(7), None, None]
    result = similarity_groups(
        make_documents_df(spark, texts),
        Similarity(3, 0.9),
        tile_sets=16,
        count_links=True,
    )
    assert collect_rows(result) == [
        (i, *row) for i, row in enumerate(groups_by_brute_force(texts, 3, "0.9"))
    ]


def test_handles_edge_case_rows_and_pair_at_threshold(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, "a b c d e f g h i j k l", 10, 1),
        (2, "A\tB\x0bC\x0cd\re\nf  g h i j k", 9, 1),
        (3, "a b c d e f g h i j", 8, 3),
        (4, None, 0, 4),
        (5, " \n", 0, 5),
        (6, " \n", 0, 6),
        (7, "É é", 1, 7),
        (8, "é é", 1, 8),
        (9, "two words", 1, 9),
        (9, "two words", 1, 9),
        (10, long_text, 199_998, 10),
        (11, f"{long_text} more", 199_999, 10),
        (None, "alone", 1, None),
        (None, "TWO words", 1, 9),
    ]
    documents = make_documents_df(
        spark, [row[1] for row in rows], [row[0] for row in rows]
    )
    result = similarity_groups(
        with_conflicting_columns(documents, "size", "digest", "leader"),
        Similarity(3, 0.9),
    )
    assert Counter(collect_rows(result)) == Counter((row[0], *row[2:]) for row in rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(words(random.Random(1), 80))
    documents = make_documents_df(
        spark,
        [f"{text} end", text, text, text, "other", "", None],
        [3, 2, 2, None, None, 4, 5],
    )
    deduped = drop_near_duplicates(
        with_conflicting_columns(documents, "document", "copy")
    )
    assert collect_rows(deduped) == [
        (*row, "theirs", "theirs")
        for row in [(2, text), (4, ""), (5, None), (None, "other")]
    ]


def test_empty_input_has_no_groups(spark):
    assert similarity_groups(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_groups_match_brute_force(spark):
    rows = sorted(read_sample_rows(), key=lambda row: row["doc_id"])
    expected = groups_by_brute_force([row["text"] for row in rows], 3, "0.9")
    result = collect_rows(close_copy_groups(spark, sample_dir("sf0.001")))
    ids = [row["doc_id"] for row in rows]
    assert result == [
        (doc_id, size, ids[root], links)
        for doc_id, (size, root, links) in zip(ids, expected)
    ]
    assert any(links for *_, links in result)
