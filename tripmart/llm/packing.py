"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that exceed it."""

from __future__ import annotations

import math
import re
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.corpus import valid_utf8_text
from tripmart.llm.fragments import FragmentCache, value_offsets
from tripmart.sources.scratch import materialize

SEQUENCE_TOKENS = 4096
BYTES_PER_ID = 4

_END_OF_LATIN = 0x250
_PLACEMENT_SCHEMA = (
    "item bigint, group bigint, bin bigint, offset bigint, open_length bigint"
)


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document in full, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns doc_id, `piece` (0-based), `start` (token offset in the document), `length` and `ids` (little-endian
    uint32 values). Null or empty text yields one piece containing only `end_id`. Each row is a separate document,
    even if its id is null or duplicated. The `tokenizers` file must be compatible with the `fragments` module.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    end_bytes = end_id.to_bytes(BYTES_PER_ID, "little")
    stride = BYTES_PER_ID * capacity

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = None
        for batch in batches:
            cache = (
                _build_token_id_cache(tokenizer_json.value) if cache is None else cache
            )
            first_row = 0
            for ids, bounds in cache.apply(batch["text"]):
                data = memoryview(ids.buffers()[2] or b"")
                byte_offsets = value_offsets(ids)[bounds].tolist()
                pieces = []
                for row, (begin, end) in enumerate(
                    zip(byte_offsets, byte_offsets[1:]), first_row
                ):
                    encoded = bytes(data[begin:end]) + end_bytes
                    pieces += [
                        (row, i // stride, encoded[i : i + stride])
                        for i in range(0, len(encoded), stride)
                    ]
                first_row += len(byte_offsets) - 1
                rows, piece_indices, piece_bytes = map(list, zip(*pieces))
                columns = [
                    batch["doc_id"].take(rows),
                    pa.array(piece_indices, pa.int32()),
                    pa.array(piece_bytes),
                ]
                yield pa.record_batch(columns, ["doc_id", "piece", "ids"])

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, ids binary"
    start = F.col("piece").cast("bigint") * capacity
    length = (F.octet_length("ids") / BYTES_PER_ID).cast("bigint")
    pieces = documents.select("doc_id", valid_utf8_text().alias("text")).mapInArrow(
        tokenize_and_split, schema
    )
    return pieces.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    fill_threshold: float = 0.999,
    group_items: int = 65_536,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, by hierarchical best-fit bin packing on `length`.

    Pieces are hash-partitioned into groups of about `group_items`, and each group is packed by best-fit decreasing.
    Bins filled to at least `fill_threshold` are final. The rest become the items of the next round, which merges
    `fan_in` groups at a time, until one group remains. Each group carries over at most `group_items // fan_in` bins,
    emptiest first, so task size doesn't grow with the input. Packing uses only lengths, never the tokens.

    Every row is placed exactly once, including duplicates and null ids. Ties in length are broken by doc_id and
    piece. A null length is treated as 0, and a length above `capacity` raises ValueError.
    """
    if fan_in < 2 or group_items < fan_in:
        raise ValueError("fan_in must be at least 2, and group_items at least fan_in")
    indexed = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("item"), F.struct("*").alias("row")
        )
    )
    items = indexed.select(
        "item", F.zeroifnull("row.length").alias("length"), "row.doc_id", "row.piece"
    )
    num_items, max_length = items.agg(
        F.count("*"), F.zeroifnull(F.max("length"))
    ).first()
    if max_length > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens can't fit a sequence of {capacity}"
        )

    num_groups = max(1, math.ceil(num_items / group_items))
    group_offset = 0
    items = items.withColumn("group", F.pmod(F.xxhash64("item"), num_groups))
    rounds = []
    while True:
        placements = _pack_round(
            items,
            group_offset,
            capacity,
            fill_threshold * capacity,
            group_items // fan_in,
        )
        if num_groups == 1:
            break
        rounds.append(materialize(placements))
        items = (
            rounds[-1]
            .filter(F.isnotnull("open_length"))
            .select(
                F.col("bin").alias("item"),
                F.col("open_length").alias("length"),
                F.floor(F.col("group") / fan_in).alias("group"),
            )
        )
        num_groups, group_offset = (
            math.ceil(num_groups / fan_in),
            group_offset + num_groups,
        )

    for earlier_round in reversed(rounds):
        placements = _propagate_bin_merges(earlier_round, placements)
    joined = indexed.join(placements, "item")
    input_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return joined.select(
        *(F.col("row")[name].alias(name) for name in input_cols),
        placements.bin.alias("sequence_id"),
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per sequence, with its concatenated binary `ids` and each piece's doc_id and offset."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    grouped = packed.groupBy("sequence_id").agg(pieces)
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough space. Returns the items' bins and offsets."""
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bins, offsets, num_bins = [], [], 0
    for length in lengths:
        i = bisect_left(free_sizes, length)
        if i == len(free_sizes):
            free_size = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_size = free_sizes[i]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[i]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bins, offsets


def _build_token_id_cache(tokenizer_json: str) -> FragmentCache:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    char_map = _build_normalization_table(tokenizer)
    whitespace, letters = (
        "".join(filter(predicate, map(chr, char_map)))
        for predicate in (str.isspace, str.isalpha)
    )
    is_plain_word = re.compile(
        f"[{whitespace}]?[{letters}]+" if char_map else "(?!)"
    ).fullmatch
    # Disable the model's own cache: it would never get a hit, and its memory isn't released when a task ends.
    getattr(model, "_resize_cache", lambda _: None)(0)

    def encode(fragment: str) -> bytes:
        if is_plain_word(fragment):
            return array(
                "I",
                [token.id for token in model.tokenize(fragment.translate(char_map))],
            ).tobytes()
        return array(
            "I", tokenizer.encode(fragment, add_special_tokens=False).ids
        ).tobytes()

    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return FragmentCache(encode, pa.large_binary(), special_tokens)


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a word's leading whitespace and each Latin letter to its normalized, pre-tokenized form.

    Normalization and pre-tokenization dominate the tokenizer's runtime, and this table lets plain words skip them.
    The table is empty if the tokenizer doesn't transform such words character by character.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    is_added_word = (
        token.content.strip().isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not tokenizer.pre_tokenizer or any(is_added_word):
        return {}
    prefix = "".join(pre_tokenize(" a"))[:-1]
    forms = {
        letter: "".join(pre_tokenize(letter))
        for letter in filter(str.isalpha, map(chr, range(_END_OF_LATIN)))
    }
    table = {
        ord(c): form
        for c, form in forms.items()
        if pre_tokenize(f" {c}a{c}") == [f"{prefix}{form}a{form}"]
    }
    newline_mapping = (
        {ord("\n"): ""} if pre_tokenize("\na") == pre_tokenize("a") else {}
    )
    return table and {ord(" "): prefix, **newline_mapping, **table}


def _pack_round(
    items: DataFrame,
    group_offset: int,
    capacity: int,
    min_fill: float,
    max_open_bins: int,
) -> DataFrame:
    """Assign each item a bin and offset. `open_length` is set on the first item of bins carried to the next round."""

    def pack_group(group: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending")
            for name in ("doc_id", "piece", "item")
            if name in group.column_names
        ]
        group = group.sort_by([("length", "descending"), *tie_breakers])
        lengths = group["length"].to_numpy()
        bins, offsets = map(np.array, best_fit(lengths.tolist(), capacity))
        bin_lengths = np.bincount(bins, lengths).astype(np.int64)
        emptiest = np.argsort(bin_lengths, kind="stable")[:max_open_bins]
        null_mask = np.ones(len(bins), bool)
        null_mask[
            np.unique(bins, return_index=True)[1][
                emptiest[bin_lengths[emptiest] < min_fill]
            ]
        ] = False
        bin_ids = ((group_offset + group["group"][0].as_py()) << 32) + bins
        columns = [
            group["item"],
            group["group"],
            bin_ids,
            offsets,
            pa.array(bin_lengths[bins], mask=null_mask),
        ]
        return pa.table(columns, ["item", "group", "bin", "offset", "open_length"])

    return items.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)


def _propagate_bin_merges(
    earlier_round: DataFrame, later_round: DataFrame
) -> DataFrame:
    """Update the bin and offset of items in `earlier_round` whose bin was merged into another in `later_round`."""
    merges = later_round.select(
        F.col("item").alias("bin"),
        F.col("bin").alias("outer_bin"),
        F.col("offset").alias("shift"),
    )
    return earlier_round.join(merges, "bin", "left").select(
        "item",
        F.coalesce("outer_bin", "bin").alias("bin"),
        (F.col("offset") + F.zeroifnull("shift")).alias("offset"),
    )
