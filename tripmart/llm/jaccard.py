"""Exact Jaccard similarity join on word shingle sets, used to group near-duplicate documents.

Documents with identical shingle sets are collapsed first. The join then runs in three stages:

1. *Prefilter.* Each set emits a sample of its longest shingles. A set that shares too few of them with the rest of
   the corpus cannot have a match, which prunes most of the corpus.
2. *Block.* The remaining candidates rank their shingles by exact frequency. Matching sets share one of their rarest
   shingles, so each set is assigned one home block, keyed by the lowest set_id that contains such a shingle, and its
   potential matches are replicated to that block.
3. *Search.* In each block, DivideSkip on the full inverted lists finds the sets with the required overlap.

Large blocks are split into tiles. Most of a large near-duplicate cluster is connected within its tiles, so only the
sets outside the largest component are then compared across tiles. Pairs that are already connected are skipped.
No filter causes false negatives; the only approximation is that shingles are identified by 64-bit hash codes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tripmart.llm.batches import map_whole_groups
from tripmart.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    unique_column_name,
    text_or_empty,
)
from tripmart.llm.divide_skip import InvertedIndex
from tripmart.operators.components import connected_components
from tripmart.operators.skew import lookup_join
from tripmart.sources.scratch import materialize, materialize_with_cleanup

# Extra shingles sampled for the prefilter, beyond the number a match may be missing. Higher values prune more sets.
PREFILTER_FRACTION = Fraction(1, 16)
PREFILTER_EXTRA_SHINGLES = 4
# A tile's capacity is `tile_sets` sets, or `tile_sets` times this many shingles.
SHINGLES_PER_TILE_SET = 2048

_SIGNATURE_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, doc_id {{}}, digest binary, size bigint, sample array<bigint>"
# 2**64 divided by the golden ratio, the usual multiplier for hashing 64-bit numbers.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Two documents match if their sets of `words`-word shingles have a Jaccard index of at least `threshold`.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text with fewer words yields a single shingle. A
    null or blank text has no shingles and never matches.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)


def similarity_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    tile_sets: int = 512,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's doc_id, `n_shingles` and `component_id`, the lowest doc_id in its connected component.

    Duplicate rows match like any other identical texts. Rows with a null doc_id are matched too, but `component_id`
    is null only if the group has no other id. `tile_sets` bounds the work per task and does not affect the result.

    `count_links` adds `n_links`, the number of other rows that a row matches directly. Pairs are not emitted, but
    every pair of distinct near duplicates is compared, so the cost is quadratic in the cluster size.
    """
    job = partial(_assign_groups, documents, similarity, tile_sets, count_links)
    columns = [
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
    ]
    if count_links:
        columns.append(F.zeroifnull("n_links").alias("n_links"))
    return materialize_with_cleanup(documents.sparkSession, job).select(columns)


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity(), tile_sets: int = 512
) -> DataFrame:
    """Keep the row with the lowest doc_id (nulls last) in each group, deduplicating rows with the same id and text."""
    key_col = unique_column_name(documents, "document")
    row_number_col = unique_column_name(documents, "copy")
    grouped_df = materialize_with_cleanup(
        documents.sparkSession,
        partial(_assign_groups, documents, similarity, tile_sets),
    )
    duplicate_keys_df = grouped_df.filter(
        F.col("document") != F.col("leader.document")
    ).select(F.col("document").alias(key_col))
    numbered_df = documents.withColumn(key_col, document_key())
    numbered_df = numbered_df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id")),
    )
    return (
        numbered_df.filter(F.col(row_number_col) == 1)
        .join(duplicate_keys_df.distinct(), key_col, "anti")
        .drop(key_col, row_number_col)
    )


def shingle_codes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted hash codes of a text's distinct shingles. Long shingles, which tend to be rare, sort first."""
    tokens = text.lower().split()
    if not tokens:
        return np.zeros(0, np.int64)
    token_hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    token_lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    num_shingles = max(1, len(tokens) - shingle_size + 1)
    shingle_hashes = token_hashes[:num_shingles]
    shingle_lengths = token_lengths[:num_shingles]
    for offset in range(1, min(shingle_size, len(tokens))):
        shingle_hashes = (
            shingle_hashes ^ shingle_hashes >> 32
        ) * _HASH_MULTIPLIER + token_hashes[offset : offset + num_shingles]
        shingle_lengths = (
            shingle_lengths + token_lengths[offset : offset + num_shingles]
        )
    codes = np.sort(
        -np.minimum(shingle_lengths, 127) << 56 | (shingle_hashes >> 8).view(np.int64)
    )
    return codes[np.concatenate([[True], codes[1:] != codes[:-1]])]


def _assign_groups(
    documents: DataFrame,
    similarity: Similarity,
    tile_sets: int,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's document key, doc_id and set size, with its group's representative as `leader`."""
    signatures_df = _compute_signatures(documents, similarity)
    ratio = similarity.ratio
    sets_df = _distinct_sets(signatures_df, ratio)
    shingles_df = _candidate_shingles(documents, sets_df, similarity.words)
    members_df = _assign_blocks(shingles_df, ratio, tile_sets)
    sets_df = _with_component(sets_df, _find_components(members_df, shingles_df, ratio))
    if count_links:
        sets_df = _with_link_counts(sets_df, members_df, shingles_df, ratio)
    sets_df = materialize(sets_df.drop("set_id", "copies", "suspect"))
    representatives_df = materialize(
        sets_df.groupBy("component").agg(F.min("first").alias("leader"))
    )
    set_groups_df = materialize(
        sets_df.join(representatives_df, "component").drop("component", "first")
    )
    return (
        signatures_df.drop("sample")
        .join(set_groups_df, "digest", "left")
        .withColumn("leader", F.coalesce("leader", _representative_sort_key()))
    )


def _representative_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "document")


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    return F.floor(
        (size * fraction.numerator + fraction.denominator - 1) / fraction.denominator
    )


def _compute_signatures(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the digest, size and prefilter `sample` of each row's shingle set."""
    shingle_size = similarity.words
    ratio = similarity.ratio

    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, samples = [], [], []
            for text in batch["text"]:
                codes = shingle_codes(text.as_py(), shingle_size)
                size = len(codes)
                num_extra = (
                    math.ceil(len(codes) * PREFILTER_FRACTION)
                    + PREFILTER_EXTRA_SHINGLES
                )
                digests.append(xxh3_128_digest(codes))
                sizes.append(size)
                samples.append(
                    codes[: size - math.ceil(size * ratio) + num_extra].copy()
                )
            columns = [
                batch["document"],
                batch["doc_id"],
                pa.array(digests),
                pa.array(sizes),
                pa.array(samples),
            ]
            yield pa.record_batch(
                columns, ["document", "doc_id", "digest", "size", "sample"]
            )

    texts_df = documents.select(
        document_key().alias("document"),
        "doc_id",
        text_or_empty().cast("binary").alias("text"),
    )
    return materialize(
        texts_df.mapInArrow(
            compute_batch_signatures,
            _SIGNATURE_SCHEMA.format(texts_df.schema["doc_id"].dataType.simpleString()),
        )
    )


def _distinct_sets(signatures_df: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each distinct non-empty set with its `first` row, row count (`copies`) and candidate flag (`suspect`).

    If a sample has E more shingles than a match may be missing, the first E shingles common to two matching sets
    appear in both samples (Wang, Li and Feng, 2012). A candidate shares at least that many with the rest of the corpus.
    """
    digest_hash = F.xxhash64("digest").alias("tag")
    code_tags_df = signatures_df.select(
        digest_hash, F.explode("sample").alias("code")
    ).groupBy("code")
    code_tags_df = code_tags_df.agg(
        F.min("tag").alias("tag"), F.max("tag").alias("last_tag")
    )
    unshared_counts_df = (
        code_tags_df.filter(F.col("tag") == F.col("last_tag"))
        .groupBy("tag")
        .agg(F.count("*").alias("unshared"))
    )
    sets_df = signatures_df.filter(F.col("size") > 0).groupBy("digest", "size")
    sets_df = sets_df.agg(
        F.min(_representative_sort_key()).alias("first"), F.count("*").alias("copies")
    )

    size = F.col("size")
    min_match_size = _ceil_fraction(size, ratio)
    sample_size = F.least(
        size,
        size
        - min_match_size
        + _ceil_fraction(size, PREFILTER_FRACTION)
        + PREFILTER_EXTRA_SHINGLES,
    )
    min_shared = F.least(
        min_match_size,
        _ceil_fraction(min_match_size, PREFILTER_FRACTION) + PREFILTER_EXTRA_SHINGLES,
    )
    # A tag collision merges the counts of different sets, so those sets bypass the prefilter.
    is_candidate = (sample_size - F.zeroifnull("unshared") >= min_shared) | (
        F.count("*").over(Window.partitionBy("tag")) > 1
    )
    set_stats_df = sets_df.select("*", digest_hash).join(
        unshared_counts_df, "tag", "left"
    )
    set_id = F.monotonically_increasing_id().alias("set_id")
    return materialize(
        set_stats_df.withColumn("suspect", is_candidate).select(
            set_id, "digest", "first", "copies", "suspect"
        )
    )


def _candidate_shingles(
    documents: DataFrame, sets_df: DataFrame, shingle_size: int
) -> DataFrame:
    """Compute all shingle `codes` of each candidate set from the text of its first row."""

    @F.arrow_udf("array<bigint>")
    def compute_codes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_codes(text.as_py(), shingle_size) for text in texts],
            pa.list_(pa.int64()),
        )

    candidates_df = sets_df.filter("suspect").select(
        "set_id", "copies", "first.document"
    )
    texts_df = documents.select(
        document_key().alias("document"), F.col("text").cast("binary")
    ).join(candidates_df, "document")
    shingles_df = (
        texts_df.drop("document")
        .dropDuplicates(["set_id"])
        .select("set_id", "copies", compute_codes("text").alias("codes"))
    )
    return materialize(shingles_df.withColumn("size", F.size("codes").cast("bigint")))


def _assign_blocks(
    shingles_df: DataFrame, ratio: Fraction, tile_sets: int
) -> DataFrame:
    """Return the sets in each `block`, with a home block flag (`at_home`), their `load` in tiles and the `block_load`.

    A pair is compared in the home block of its smaller set. With shingles ordered by frequency, the rarest shared
    shingle precedes all other shared ones, so it cannot be among the most frequent of either set (prefix filtering).
    """
    postings_df = shingles_df.select("set_id", "size", F.explode("codes").alias("code"))
    frequencies_df = postings_df.groupBy("code").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("first_holder")
    )
    shared_postings_df = lookup_join(
        postings_df, materialize(frequencies_df.filter(F.col("holders") > 1)), ["code"]
    )

    set_window = Window.partitionBy("set_id")
    size = F.col("size")
    ranked_df = shared_postings_df.withColumn(
        "rank",
        F.row_number().over(set_window.orderBy(F.desc("holders"), F.desc("code"))),
    )
    prefix_df = ranked_df.filter(F.col("rank") >= _ceil_fraction(size, ratio))
    prefix_df = prefix_df.withColumn(
        "seeks", F.col("rank") >= _ceil_fraction(size, 2 * ratio / (1 + ratio))
    )
    home_block = F.min(F.when(F.col("seeks"), F.col("first_holder"))).over(set_window)
    prefix_df = materialize(
        prefix_df.select("code", "set_id", "size", "seeks", home_block.alias("home"))
    )

    probes_df = prefix_df.filter("seeks").groupBy("code", F.col("home").alias("block"))
    probes_df = probes_df.agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    candidates_df = prefix_df.join(probes_df, "code").filter(
        (size >= F.col("smallest")) & (_ceil_fraction(size, ratio) <= F.col("largest"))
    )
    load = F.greatest(size / SHINGLES_PER_TILE_SET, F.lit(1)) / tile_sets
    is_home_block = F.col("home").eqNullSafe(F.col("block"))
    members_df = candidates_df.select(
        "block",
        "set_id",
        is_home_block.alias("at_home"),
        F.least(load, F.lit(1)).alias("load"),
    )
    members_df = materialize(members_df.distinct())
    blocks_df = members_df.groupBy("block").agg(
        F.sum("load").alias("block_load"), F.count("*").alias("sets")
    )
    return members_df.join(
        materialize(blocks_df.filter(F.col("sets") > 1).drop("sets")), "block"
    )


def _find_components(
    members_df: DataFrame, shingles_df: DataFrame, ratio: Fraction
) -> DataFrame:
    """Find the connected components of the candidate sets."""

    def find_edges(seats: DataFrame) -> DataFrame:
        return materialize(
            _search_tiles(
                seats,
                shingles_df,
                partial(_spanning_links, ratio),
                "node bigint, root bigint",
            )
        )

    is_tiled = F.col("block_load") > 1
    # Assign each set in a large block to two tiles, so that components can merge across tiles.
    num_tiles = F.when(is_tiled, F.ceil(2 * F.col("block_load"))).otherwise(1)
    group_keys = [
        F.xxhash64("block", F.pmod(F.xxhash64("set_id", F.lit(salt)), num_tiles))
        for salt in range(2)
    ]
    search_columns = {
        "component": F.col("set_id"),
        "searches": F.col("at_home"),
        "indexed": F.lit(True),
    }
    assignments_df = members_df.withColumns(search_columns).withColumn(
        "group", F.explode(F.array_distinct(F.array(*group_keys)))
    )
    roots_df = connected_components(find_edges(assignments_df))

    tiled_df = materialize(_with_component(members_df.filter(is_tiled), roots_df))
    if tiled_df.isEmpty():
        return roots_df
    component_sizes_df = tiled_df.groupBy("block", "component").count()
    largest_components_df = component_sizes_df.groupBy("block").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest")
    )
    tiled_df = tiled_df.join(materialize(largest_components_df), "block").withColumn(
        "settled", F.col("component") == F.col("largest")
    )
    cross_tile_edges_df = find_edges(_tile_pairs(tiled_df))
    return (
        roots_df
        if cross_tile_edges_df.isEmpty()
        else connected_components(roots_df.union(cross_tile_edges_df))
    )


def _with_component(sets_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = sets_df.join(
        roots_df.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return joined_df.withColumn("component", F.coalesce("root", "set_id")).drop("root")


def _with_link_counts(
    sets_df: DataFrame, members_df: DataFrame, shingles_df: DataFrame, ratio: Fraction
) -> DataFrame:
    assignments_df = _tile_pairs(
        members_df.withColumns({"component": F.col("set_id"), "settled": F.lit(False)})
    )
    link_counts_df = _search_tiles(
        assignments_df,
        shingles_df,
        partial(_link_counts, ratio),
        "set_id bigint, links bigint",
    )
    joined_df = sets_df.join(
        link_counts_df.groupBy("set_id").agg(F.sum("links").alias("n_links")),
        "set_id",
        "left",
    )
    return joined_df.withColumn(
        "n_links", F.col("copies") - 1 + F.zeroifnull("n_links")
    )


def _tile_pairs(members_df: DataFrame) -> DataFrame:
    """Assign members to one group per ordered pair of tiles in a block, skipping pairs where both are `settled`."""
    loads = [
        F.sum(F.when(F.col("settled") == is_settled, F.col("load")).otherwise(0))
        for is_settled in (False, True)
    ]
    tile_counts_df = (
        members_df.groupBy("block")
        .agg(*map(F.ceil, loads))
        .toDF("block", "open_tiles", "settled_tiles")
    )
    is_settled = F.col("settled")
    open_tiles = F.col("open_tiles")
    settled_tiles = F.col("settled_tiles")
    set_hash = F.xxhash64("set_id")
    tile_id = F.when(
        is_settled, open_tiles + F.pmod(set_hash, settled_tiles)
    ).otherwise(F.pmod(set_hash, open_tiles))
    paired_tile_ids = F.sequence(
        F.lit(0), open_tiles + F.when(is_settled, 0).otherwise(settled_tiles) - 1
    )
    replicated_df = members_df.join(
        materialize(tile_counts_df.filter(open_tiles > 0)), "block"
    ).withColumn("other", F.explode(paired_tile_ids))
    assignments_df = replicated_df.withColumn(
        "searches", F.explode(F.array_distinct(F.array("at_home", F.lit(False))))
    )
    group_key = F.when(
        F.col("searches"), F.xxhash64("block", tile_id, "other")
    ).otherwise(F.xxhash64("block", "other", tile_id))
    return assignments_df.withColumns(
        {"group": group_key, "indexed": ~F.col("searches")}
    )


def _search_tiles(
    seats: DataFrame, shingles_df: DataFrame, search_fn: partial, schema: str
) -> DataFrame:
    tile_shingles_df = seats.select(
        "group", "set_id", "component", "searches", "indexed"
    ).join(shingles_df, "set_id")
    return map_whole_groups(tile_shingles_df, search_fn, schema)


def _spanning_links(ratio: Fraction, seats: pa.RecordBatch) -> pa.RecordBatch:
    """Return, per tile, the edges of a spanning forest that connects the components of all matching sets."""
    nodes, roots = [], []
    for tile in _iter_tiles(seats):
        components = tile["component"].to_numpy().copy()
        for row, matches in _find_matches(tile, ratio, components):
            root, *merged = np.unique(components[[row, *matches]]).tolist()
            components[np.isin(components, merged)] = root
            nodes += merged
            roots += [root] * len(merged)
    return pa.record_batch(
        {"node": pa.array(nodes, pa.int64()), "root": pa.array(roots, pa.int64())}
    )


def _link_counts(ratio: Fraction, seats: pa.RecordBatch) -> pa.RecordBatch:
    """For each tile assignment in `seats`, sum the row counts of the sets that it matches."""
    batches = []
    for tile in _iter_tiles(seats):
        row_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        for row, matches in _find_matches(tile, ratio, tile["set_id"].to_numpy()):
            link_counts[row] += row_counts[matches].sum()
            link_counts[matches] += row_counts[row]
        batches.append(
            pa.record_batch({"set_id": tile["set_id"], "links": link_counts})
        )
    return pa.concat_batches(batches)


def _iter_tiles(seats: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split the tile assignments into one batch per group, each sorted by ascending set size."""
    seats = seats.sort_by([(name, "ascending") for name in ("group", "size", "set_id")])
    _, starts, lengths = np.unique(
        seats["group"].to_numpy(), return_index=True, return_counts=True
    )
    return map(seats.slice, starts.tolist(), lengths.tolist())


def _find_matches(
    tile: pa.RecordBatch, ratio: Fraction, components: np.ndarray
) -> Iterator[tuple[int, list[int]]]:
    """Yield each probe row with its matches among the later indexed rows that are currently in another component."""
    indexed_rows = np.flatnonzero(tile["indexed"].to_numpy(zero_copy_only=False))
    if not len(indexed_rows):
        return
    sizes = tile["size"].to_numpy()
    sets = np.split(tile["codes"].flatten().to_numpy(), np.cumsum(sizes)[:-1])
    index = InvertedIndex([sets[row] for row in indexed_rows])
    overlap_ratio = ratio / (1 + ratio)
    for row in np.flatnonzero(tile["searches"].to_numpy(zero_copy_only=False)).tolist():
        min_overlap = -(
            -(sizes[row] + sizes[indexed_rows])
            * overlap_ratio.numerator
            // overlap_ratio.denominator
        )
        is_candidate = (
            (indexed_rows > row)
            & (min_overlap <= sizes[row])
            & (components[indexed_rows] != components[row])
        )
        if matches := list(index.search(sets[row], min_overlap * is_candidate)):
            yield row, indexed_rows[matches].tolist()
