"""Exact substring deduplication: remove all long repeated byte strings from a corpus using sparse suffix arrays.

A *window* is a substring of `min_bytes` bytes. Each window selects a content-defined *anchor* (its minimizer), so
identical windows select the same anchor and adjacent windows usually share one. A *segment* is the byte range
covered by the windows of one anchor, and its *key* is a hash of bytes common to all of them. Identical windows
therefore have the same key. The algorithm is:

1. Generate all segments, about one per 0.4 * `min_bytes` of text, and drop those with a unique key.
2. Group the rest by key. Sort the suffixes that start at their anchors, and the reversed prefixes that end there.
   Two anchors are in identical windows if their forward and backward longest common prefixes (LCPs) add up to at
   least `min_bytes`.
3. Salt hot keys across several tasks. Each task resolves exact duplicate segments and splits the distinct ones
   into narrower segments with longer keys for the next iteration.

Hashes are only used to generate candidates. Matches are verified on the bytes, so the result is exact.

Passages of `min_words` words use the same algorithm, with each word encoded as its 64-bit hash. There are no false
negatives, and a false positive requires a 64-bit hash collision. Windows and anchors are aligned to a *unit*: one
byte for raw text, or eight for word hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from tripmart.llm.batches import map_whole_groups
from tripmart.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    unique_column_name,
    text_or_empty,
)
from tripmart.llm.suffix_sort import suffix_array
from tripmart.operators.skew import lookup_join
from tripmart.sources.scratch import materialize, materialize_with_cleanup

MIN_REPEAT_BYTES = 400
MIN_PASSAGE_WORDS = 51
WINDOWS_PER_STEP = 2**16
SEGMENTS_PER_BATCH = 2**14
# Number of narrower segments that a hot key's segment is split into per iteration.
FAN_OUT = 8

_SEGMENT_POSITION_SCHEMA = pa.schema(
    {"key": pa.int64(), "start": pa.int32(), "anchor": pa.int32(), "end": pa.int32()}
)
# A null key marks a confirmed match rather than a segment: the bytes from start to end are repeated.
_SEGMENT_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, key bigint, start int, anchor int, end int"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
# 2**64 divided by the golden ratio, the standard multiplier for 64-bit Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_HASH_BYTES = 8

Ranges = list[tuple[int, int]]
# Encodes a text as the bytes to search for repeats.
TextEncoder = Callable[[bytes], bytes]
# Maps repeated ranges in the encoded bytes to the ranges to remove from the original text.
RangeMapper = Callable[[bytes, Ranges], Ranges]


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    group_rows: int = 1024,
) -> DataFrame:
    """Add `spans`, each text's maximal repeated UTF-8 byte ranges, and `kept`, the remaining bytes.

    A byte is repeated if it is part of a substring of `min_bytes` bytes that also occurs at another position, in
    the same row or another, overlaps included. All occurrences in the original input are removed, and matches never
    cross document boundaries. Duplicate rows therefore match each other regardless of id. Null text is treated as
    empty. With `whole_characters`, spans are widened so that `kept` is valid UTF-8. `group_rows` only limits the
    work per key in one task.
    """
    if min_bytes < 1 or group_rows < 2:
        raise ValueError("min_bytes must be at least 1, and group_rows at least 2")
    find_ranges = partial(
        _find_repeated_ranges,
        _select_texts(documents, min_bytes),
        min_bytes,
        group_rows,
    )
    return _remove_matches(
        documents, find_ranges, _character_ranges if whole_characters else None
    )


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_PASSAGE_WORDS, group_rows: int = 1024
) -> DataFrame:
    """Like `remove_repeats`, but match sequences of `min_words` consecutive words regardless of byte length.

    Words are split on ASCII whitespace. Matching is case-sensitive but ignores the type and amount of whitespace.
    Spans start and end on word boundaries, so `kept` is valid UTF-8 if the input is.
    """
    if min_words < 1 or group_rows < 2:
        raise ValueError("min_words must be at least 1, and group_rows at least 2")
    texts = _select_texts(documents, 2 * min_words - 1)
    find_ranges = partial(
        _find_repeated_ranges,
        texts,
        min_words * _HASH_BYTES,
        group_rows,
        _hash_words,
        _HASH_BYTES,
    )
    return _remove_matches(documents, find_ranges, _word_ranges)


def _select_texts(documents: DataFrame, min_bytes: int) -> DataFrame:
    texts = documents.select(
        document_key().alias("document"),
        text_or_empty().cast("binary").alias("content"),
    )
    return texts.filter(F.length("content") >= min_bytes)


def _remove_matches(
    documents: DataFrame,
    find_ranges: Callable[[], DataFrame],
    map_ranges: RangeMapper | None,
) -> DataFrame:
    content = text_or_empty().cast("binary")
    key_col = unique_column_name(documents, "document")
    match_col = unique_column_name(documents, "found")
    ranges = materialize_with_cleanup(documents.sparkSession, find_ranges).toDF(
        key_col, match_col
    )
    joined = documents.withColumn(key_col, document_key()).join(ranges, key_col, "left")
    deduplicated = joined.withColumn(
        match_col,
        _remove_ranges(
            F.when(F.isnotnull(match_col), content), F.col(match_col), map_ranges
        ),
    )
    output_cols = {
        "spans": F.col(match_col).spans,
        "kept": F.coalesce(F.col(match_col).kept, content),
    }
    return deduplicated.withColumns(output_cols).drop(key_col, match_col)


def _find_repeated_ranges(
    texts: DataFrame,
    length: int,
    group_rows: int,
    spell: TextEncoder = bytes,
    unit: int = 1,
) -> DataFrame:
    """For each document with repeated windows, return possibly overlapping byte ranges that cover exactly those."""
    results = [
        materialize(
            texts.mapInArrow(
                partial(_find_segments, length, unit, spell), _SEGMENT_SCHEMA
            )
        )
    ]
    candidates = _with_shared_key(results[0])
    if candidates is not None:
        candidates = _attach_segment_contents(candidates, texts, spell)
    width = 1
    while width <= _max_anchor_offset(length):
        width *= FAN_OUT
    while candidates is not None:
        width = max(1, width // FAN_OUT)
        row_hash = F.hash(F.spark_partition_id(), "document", "start")
        salt = F.when(F.isnull("key"), row_hash).otherwise(
            F.pmod(row_hash, F.ceil(F.col("sharers") / group_rows))
        )
        salted = candidates.withColumns(
            {"group": F.xxhash64("key", salt), "crowded": F.col("sharers") > group_rows}
        )
        compared = map_whole_groups(
            salted,
            partial(_compare_segments, length, unit, width),
            f"{_SEGMENT_SCHEMA}, content binary",
        )
        results.append(materialize(compared))
        candidates = _with_shared_key(results[-1])
    matches = reduce(
        DataFrame.union, (df.filter(F.isnull("key")).drop("content") for df in results)
    )
    return matches.groupBy("document").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )


def _with_shared_key(rows: DataFrame) -> DataFrame | None:
    """Return the segments with a duplicate key and that key's count as `sharers`, or None if there are none."""
    segments = rows.filter(F.isnotnull("key"))
    counts = materialize(
        segments.groupBy("key")
        .agg(F.count("*").alias("sharers"))
        .filter(F.col("sharers") > 1)
    )
    return None if counts.isEmpty() else lookup_join(segments, counts, ["key"])


def _attach_segment_contents(
    segments: DataFrame, texts: DataFrame, spell: TextEncoder = bytes
) -> DataFrame:
    """Add each segment's bytes, and emit matches for texts found to be exact duplicates.

    The representative of a set of duplicates depends on row order, and the output is shuffled. Sorting makes it
    deterministic: a task retried after executor loss must reproduce the output that other tasks have partly read.
    """
    segment_lists = segments.groupBy("document").agg(
        F.collect_set(F.struct(*_SEGMENT_POSITION_SCHEMA.names, "sharers")).alias(
            "segments"
        )
    )
    sorted_texts = texts.join(
        materialize(segment_lists), "document"
    ).sortWithinPartitions("document.text_hash", "document.id_hash")
    return sorted_texts.mapInArrow(
        partial(_extract_segments, spell),
        f"{_SEGMENT_SCHEMA}, sharers bigint, content binary",
    )


def _max_anchor_offset(length: int) -> int:
    """Return the maximum anchor offset within a window. The last quarter is reserved to leave bytes for the key."""
    return length - max(1, length // 4)


def _segment_key(key_bytes: bytes, min_offset: int) -> int:
    return xxh3_64_intdigest(key_bytes, min_offset) - 2**63


def _hash_words(text: bytes) -> bytes:
    return b"".join(map(xxh3_64_digest, text.split()))


def _find_segments(
    length: int, unit: int, spell: TextEncoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_length = length - _max_anchor_offset(length)
    for batch in batches:
        results = []
        for row, value in enumerate(batch["content"]):
            text = spell(value.as_py())
            for positions in _segment_positions(text, length, unit):
                keys = [
                    _segment_key(text[anchor : anchor + key_length], 0)
                    for _, anchor, _ in positions
                ]
                distinct = range(len(positions))
                if len(set(keys)) < len(keys):
                    # Periodic text has an anchor in every period, all with identical segments, so deduplicate them.
                    distinct, duplicates = _find_distinct_and_duplicates(
                        [text[start:end] for start, _, end in positions]
                    )
                    results += [
                        (row, None, start, None, end)
                        for start, end in _merge_ranges(
                            positions[i][::2] for i in duplicates
                        )
                    ]
                results += [(row, keys[index], *positions[index]) for index in distinct]
                if len(results) >= SEGMENTS_PER_BATCH:
                    yield _to_record_batch(batch, results, _SEGMENT_POSITION_SCHEMA)
                    results = []
        yield _to_record_batch(batch, results, _SEGMENT_POSITION_SCHEMA)


def _segment_positions(
    text: bytes, length: int, unit: int
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield lists of segment (start, anchor, end). A window's anchor is its leftmost 8-gram with the minimum hash."""
    max_offset = _max_anchor_offset(length) // unit
    n_windows = (len(text) - length) // unit + 1
    ngrams = np.ndarray(len(text) // unit, "<u8", text + bytes(7), strides=unit)
    ngram_mask = np.uint64(256 ** min(8, length - _max_anchor_offset(length)) - 1)
    for chunk_start in range(0, n_windows, WINDOWS_PER_STEP):
        chunk_end = min(chunk_start + WINDOWS_PER_STEP, n_windows)
        minimizers = (
            ngrams[chunk_start : chunk_end + max_offset] & ngram_mask
        ) * _HASH_MULTIPLIER & ~_LOW_32_BITS_MASK
        minimizers |= np.arange(chunk_start, chunk_end + max_offset, dtype=np.uint64)
        covered = 1
        while covered <= max_offset:
            step = min(covered, max_offset + 1 - covered)
            minimizers, covered = (
                np.minimum(minimizers[:-step], minimizers[step:]),
                covered + step,
            )
        boundaries = [
            0,
            *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist(),
        ]
        starts = [(chunk_start + boundary) * unit for boundary in boundaries]
        ends = [start + length - unit for start in (*starts[1:], chunk_end * unit)]
        yield list(
            zip(
                starts,
                [
                    anchor * unit
                    for anchor in (minimizers[boundaries] & _LOW_32_BITS_MASK).tolist()
                ],
                ends,
            )
        )


def _extract_segments(
    spell: TextEncoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode each text's segment list into one row per segment, including its bytes.

    Duplicate texts in a batch are marked as fully repeated. One representative is enough to match other texts.
    """
    schema = pa.schema(
        [*_SEGMENT_POSITION_SCHEMA, ("sharers", pa.int64()), ("content", pa.binary())]
    )
    for input_batch in batches:
        all_texts = [spell(text) for text in input_batch["content"].to_pylist()]
        distinct, duplicates = _find_distinct_and_duplicates(all_texts)
        yield _to_record_batch(
            input_batch,
            [(row, None, 0, 0, len(all_texts[row]), None, None) for row in duplicates],
            schema,
        )

        batch = input_batch.drop_columns("content").take(distinct)
        texts, segments = [all_texts[row] for row in distinct], batch[
            "segments"
        ].flatten()
        parent_rows = pc.list_parent_indices(batch["segments"])
        for offset in range(0, len(segments), SEGMENTS_PER_BATCH):
            rows, chunk = (
                parent_rows[offset : offset + SEGMENTS_PER_BATCH],
                segments[offset : offset + SEGMENTS_PER_BATCH],
            )
            chunk = pa.RecordBatch.from_struct_array(chunk).add_column(
                0, "document", batch["document"].take(rows)
            )
            positions = zip(
                *(
                    column.to_numpy().tolist()
                    for column in (rows, chunk["start"], chunk["end"])
                )
            )
            yield chunk.append_column(
                "content",
                pa.array([texts[row][start:end] for row, start, end in positions]),
            )


def _compare_segments(
    length: int, unit: int, width: int, segments: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the matches among `segments`, plus distinct hot-key segments split into segments of `width` windows."""
    contents = segments["content"].to_pylist()
    starts, anchors, ends = (
        segments[name].to_numpy().tolist() for name in ("start", "anchor", "end")
    )
    hot_key_flags = segments["crowded"].to_pylist()
    matched_rows, regular_rows, hot_rows = (
        [row for row, flag in enumerate(hot_key_flags) if flag is value]
        for value in (None, False, True)
    )

    results = [(row, None, starts[row], None, ends[row], None) for row in matched_rows]
    before = [contents[row][: anchors[row] - starts[row]][::-1] for row in regular_rows]
    after = [contents[row][anchors[row] - starts[row] :] for row in regular_rows]
    for index, min_offset, max_offset in _find_repeated_offsets(
        before, after, length, unit
    ):
        row = regular_rows[index]
        results.append(
            (
                row,
                None,
                anchors[row] - max_offset,
                None,
                anchors[row] - min_offset + length,
                None,
            )
        )

    distinct, duplicates = _find_distinct_and_duplicates(
        [contents[row] for row in hot_rows]
    )
    results += [
        (row, None, starts[row], None, ends[row], None)
        for row in (hot_rows[index] for index in duplicates)
    ]
    for row in (hot_rows[index] for index in distinct):
        for key, start, end in _split_segment(
            contents[row], anchors[row] - starts[row], length, width
        ):
            results.append(
                (
                    row,
                    key,
                    starts[row] + start,
                    anchors[row],
                    starts[row] + end,
                    contents[row][start:end],
                )
            )
    return _to_record_batch(
        segments,
        results,
        _SEGMENT_POSITION_SCHEMA.append(pa.field("content", pa.binary())),
    )


def _find_repeated_offsets(
    before: list[bytes], after: list[bytes], length: int, unit: int
) -> Iterator[tuple[int, int, int]]:
    """For each anchor in a repeated window, return its index and its minimum and maximum offset in such windows.

    In a suffix array, strings that share a prefix of a given length form an LCP interval. Two anchors are at the
    same offset of identical windows if they share an interval in both the forward and backward arrays. Intervals
    only change at LCP values, so only those offsets are checked.
    """
    (backward_order, backward_lcp), (forward_order, forward_lcp) = suffix_array(
        before
    ), suffix_array(after)
    backward_rank = np.argsort(backward_order)[forward_order]
    min_offsets = np.full(len(after), length)
    max_offsets = np.full(len(after), -1)
    offsets = np.union1d(
        backward_lcp // unit * unit, length - forward_lcp // unit * unit
    )
    for offset in offsets[offsets <= _max_anchor_offset(length)]:
        interval_ids = (
            np.cumsum(forward_lcp < length - offset) << 32
            | np.cumsum(backward_lcp < offset)[backward_rank]
        )
        order = np.argsort(interval_ids, kind="stable")
        duplicates = np.flatnonzero(np.diff(interval_ids[order]) == 0)
        repeated = order[np.concatenate([duplicates, duplicates + 1])]
        min_offsets[repeated[max_offsets[repeated] < 0]] = offset
        max_offsets[repeated] = offset
    has_match = max_offsets >= 0
    return zip(
        forward_order[has_match].tolist(),
        min_offsets[has_match].tolist(),
        max_offsets[has_match].tolist(),
    )


def _split_segment(
    content: bytes, anchor: int, length: int, width: int
) -> Iterator[tuple[int, int, int]]:
    """Group a segment's windows into buckets of `width` anchor offsets, and yield (key, start, end) for each."""
    first_offset = anchor + length - len(content)
    for min_offset in range(first_offset - first_offset % width, anchor + 1, width):
        max_offset = min(min_offset + width - 1, _max_anchor_offset(length))
        key_bytes = content[anchor - min_offset : anchor - max_offset + length]
        yield _segment_key(key_bytes, min_offset), max(anchor - max_offset, 0), min(
            anchor - min_offset + length, len(content)
        )


def _find_distinct_and_duplicates(
    contents: Sequence[bytes],
) -> tuple[list[int], set[int]]:
    """Return the first index of each distinct value, and all indexes of values that occur more than once."""
    first_indexes, duplicates = {}, set()
    for index, content in enumerate(contents):
        if (first_index := first_indexes.setdefault(content, index)) != index:
            duplicates |= {first_index, index}
    return list(first_indexes.values()), duplicates


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _to_record_batch(
    source: pa.RecordBatch, results: list[tuple], fields: pa.Schema
) -> pa.RecordBatch:
    """Build a batch from (row index, *values of `fields`) tuples, looking up each document key in `source`."""
    rows, *columns = zip(*results) if results else [()] * (len(fields) + 1)
    batch = pa.record_batch(columns, schema=fields)
    return batch.add_column(
        0, "document", source["document"].take(pa.array(rows, pa.int64()))
    )


def _remove_ranges(
    content: Column, ranges: Column, map_ranges: RangeMapper | None
) -> Column:
    @F.arrow_udf("spans array<struct<start int, end int>>, kept binary")
    def remove_ranges_udf(contents: pa.Array, range_lists: pa.Array) -> pa.Array:
        all_ranges = list(
            zip(
                *(
                    column.to_numpy().tolist()
                    for column in range_lists.flatten().flatten()
                )
            )
        )
        list_offsets = np.cumsum(
            [0, *range_lists.value_lengths().fill_null(0).to_numpy()]
        ).tolist()
        spans, kept_texts = [], []
        for value, list_start, list_end in zip(
            contents, list_offsets, list_offsets[1:]
        ):
            text, runs = value.as_py(), _merge_ranges(all_ranges[list_start:list_end])
            if map_ranges and runs:
                runs = map_ranges(text, runs)
            bounds = [0, *(bound for run in runs for bound in run), None]
            spans.append(runs)
            kept_texts.append(
                text
                and b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        return pa.StructArray.from_arrays(
            [pa.array(spans, _SPANS_TYPE), pa.array(kept_texts, pa.binary())],
            ["spans", "kept"],
        )

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a downstream filter.
    return remove_ranges_udf.asNondeterministic()(content, ranges)


def _word_ranges(text: bytes, runs: Ranges) -> Ranges:
    """Map `runs` of word hashes to byte ranges in `text`, ignoring partial hashes that a run may match by chance."""
    in_word = np.frombuffer((b" " + text + b" ").translate(_IS_WORD_BYTE), bool)
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
    index_ranges = (
        (-(-start // _HASH_BYTES), end // _HASH_BYTES - 1) for start, end in runs
    )
    return [
        (int(word_bounds[first, 0]), int(word_bounds[last, 1]))
        for first, last in index_ranges
        if first <= last
    ]


def _character_ranges(text: bytes, runs: Ranges) -> Ranges:
    return _merge_ranges(
        (_find_char_boundary(text, start, -1), _find_char_boundary(text, end, 1))
        for start, end in runs
    )


def _find_char_boundary(text: bytes, position: int, step: int) -> int:
    """Return the first UTF-8 character boundary, scanning from `position` (inclusive) in the direction of `step`."""
    while 0 < position < len(text) and text[position] & 0b1100_0000 == 0b1000_0000:
        position += step
    return position
