import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_mixed_texts,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import sort_rows, collect_rows
from tests.support.fixtures import sample_dir
from tests.support.rows import make_df
from tripmart.llm.corpus import tokenizer_file
from tripmart.llm.packing import (
    assemble_sequences,
    best_fit,
    pack_pieces,
    tokenize_pieces,
)
from tripmart.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, packed_documents


def reference_pieces(tokenizer_name, documents, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    pieces = []
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = enumerate(np.split(ids, range(capacity, len(ids), capacity)))
        pieces += [
            (doc_id, i, i * capacity, len(chunk), chunk.tobytes())
            for i, chunk in chunks
        ]
    return sorted(pieces)


def make_pieces_df(spark, lengths, ids=None):
    return make_df(
        spark,
        "doc_id bigint, length bigint, piece int",
        *zip(ids or range(len(lengths)), lengths),
    )


def sequence_lengths(packed):
    """Return the sorted sequence lengths, asserting that the pieces in each sequence are contiguous."""
    totals = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        packed.fillna(0), "sequence_id", "offset", "length"
    ):
        assert offset == totals[sequence_id]
        totals[sequence_id] += length
    return sorted(totals.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 10)))
def test_best_fit_assigns_each_item_to_fullest_bin_that_fits(lengths):
    bin_loads = []
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 10), strict=True):
        assert offset == max(
            (load for load in bin_loads if load + length <= 10), default=0
        )
        bin_loads += [0] * (bin_id == len(bin_loads))
        assert bin_loads[bin_id] == offset
        bin_loads[bin_id] += length


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_token_ids_match_reference_tokenizer(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_mixed_texts(random.Random(2), 2000),
        "a " * 15,
        "a " * 16,
        "long text " * 20_000,
    ]
    pieces = tokenize_pieces(
        make_documents_df(spark, texts).coalesce(2),
        tokenizer_file(name),
        end_id=1,
        capacity=16,
    )
    assert collect_rows(pieces) == reference_pieces(name, enumerate(texts), 16)


def test_underfull_bins_are_merged_hierarchically(spark):
    packed = pack_pieces(
        make_pieces_df(spark, [1] * 64), capacity=100, group_items=8, fan_in=2
    )
    assert sequence_lengths(packed) == [64]


def test_packing_across_many_groups_is_near_optimal(spark, no_broadcast):
    rng = random.Random(3)
    lengths = [min(math.ceil(rng.lognormvariate(3, 1)), 200) for _ in range(6000)]
    packed_lengths = sequence_lengths(
        pack_pieces(
            make_pieces_df(spark, lengths), capacity=200, group_items=500, fan_in=4
        )
    )
    assert (
        sum(packed_lengths) == sum(lengths)
        and packed_lengths[-1] == 200
        and len(packed_lengths) <= 1.005 * sum(lengths) / 200
    )


def test_unmergeable_bins_are_preserved(spark):
    assert (
        sequence_lengths(
            pack_pieces(make_pieces_df(spark, [6] * 40), 10, group_items=10, fan_in=4)
        )
        == [6] * 40
    )


def test_edge_case_rows_are_packed_exactly_once(spark):
    pieces = make_pieces_df(spark, [5, 5, 5, None, 0, 10], [1, 1, None, 2, 3, 4])
    packed = pack_pieces(
        with_conflicting_columns(pieces, "item", "row", "bin", "offset"), capacity=10
    )
    assert sequence_lengths(packed) == [5, 10, 10]
    assert collect_rows(packed.drop("sequence_id", "offset")) == [
        (*row, *["theirs"] * 3) for row in collect_rows(pieces)
    ]
    assert pack_pieces(pieces.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="can't fit"):
        pack_pieces(pieces, capacity=9)


def test_documents_round_trip_through_assembled_sequences(spark):
    pieces = tokenize_pieces(
        make_documents_df(spark, ["a b c", None, "d e"]),
        tokenizer_file(PACKING_TOKENIZER),
        1,
        5,
    )
    sequences = assemble_sequences(pack_pieces(pieces, capacity=5)).collect()
    unpacked = [
        zip(row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]))
        for row in sequences
    ]
    result = sort_rows(
        (doc_id, ids.tobytes()) for sequence in unpacked for doc_id, ids in sequence
    )
    assert len(sequences) == 2 and result == collect_rows(pieces, "doc_id", "ids")


def test_sample_corpus_packing_plan(spark):
    pieces = reference_pieces(
        PACKING_TOKENIZER,
        ((row["doc_id"], row["text"]) for row in read_sample_rows()),
        4096,
    )
    packed = packed_documents(spark, sample_dir("sf0.001"))
    assert collect_rows(packed.drop("sequence_id", "offset")) == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    ]
    packed_lengths = sequence_lengths(packed)
    assert (
        packed_lengths[-1] <= 4096
        and len(packed_lengths) <= math.ceil(sum(packed_lengths) / 4096) + 1
    )
