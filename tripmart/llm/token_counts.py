"""Count byte-level BPE tokens without materializing them."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tripmart.llm.corpus import valid_utf8_text
from tripmart.llm.fragments import FragmentCache

# Latin letters with an optional leading space form a single word and need no pre-tokenization.
_PLAIN_WORD_PATTERN = " ?[A-Za-zÀ-ÖØ-öø-ɏ]+"
# Symbols 0 to 255 are raw bytes. The sentinel never merges, and marks word boundaries and unlinked nodes.
_SENTINEL_SYMBOL = 256


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, each text's untruncated token count using the `tokenizers` file at `tokenizer_path`.

    No BOS or EOS token is added, but a special token that appears in the text counts as one. Null and empty texts
    have 0 tokens. Rows are counted independently, regardless of id or length, and without a shuffle.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        _read_vocabulary(tokenizer_path)
    )

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks, merged_symbols, special_tokens = vocabulary.value
        # Letter classification depends on the Unicode version, so the library pre-tokenizes all but plain words.
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        longest_first = sorted(special_tokens, key=len, reverse=True)
        split_on_special_tokens = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        ).split
        has_alpha_special_token = any(
            token.strip().isalpha() for token in special_tokens
        )
        is_plain_word = re.compile(
            "(?!)" if has_alpha_special_token else _PLAIN_WORD_PATTERN
        ).fullmatch

        def count_fragment_tokens(fragment: str) -> int:
            if is_plain_word(fragment):
                return count_bpe_tokens(fragment.encode(), ranks, merged_symbols)
            parts = split_on_special_tokens(fragment)
            n_tokens = len(parts) - 1
            for part in parts:
                for _, (start, end) in pre_tokenize(part):
                    n_tokens += count_bpe_tokens(
                        part[start:end].encode(), ranks, merged_symbols
                    )
            return n_tokens

        cache = FragmentCache(count_fragment_tokens, pa.int64(), special_tokens)
        for texts in batches:
            totals = [
                np.diff(np.r_[0, np.cumsum(counts)][offsets])
                for counts, offsets in cache.apply(texts)
            ]
            yield pa.array(np.concatenate(totals), pa.int64())

    return documents.withColumn("n_tokens", count_tokens_udf(valid_utf8_text()))


def count_bpe_tokens(
    word: bytes, ranks: list[dict[int, int]], merged_symbols: list[int]
) -> int:
    """Return the word's token count (byte length minus number of merges) in O(n log n).

    Symbols form a doubly linked list, and a heap orders adjacent pairs by rank, then position. Pairs invalidated
    by an earlier merge stay in the heap and are skipped when popped (lazy deletion). `ranks[left][right]` is a
    pair's merge rank, and `merged_symbols[rank]` is the symbol that the merge produces.
    """
    length = len(word)
    symbols = [*word, _SENTINEL_SYMBOL]
    prev_node = [*range(-1, length)]
    next_node = [*range(1, length + 2)]
    heap = [
        (rank, i)
        for i in range(length - 1)
        if (rank := ranks[word[i]].get(word[i + 1])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, node = heappop(heap)
        successor = next_node[node]
        if ranks[symbols[node]].get(symbols[successor]) != rank:
            continue
        n_merges += 1
        symbols[node] = symbol = merged_symbols[rank]
        symbols[successor] = _SENTINEL_SYMBOL
        left = prev_node[node]
        right = next_node[successor]
        next_node[node], prev_node[right] = right, node
        if (rank := ranks[symbols[left]].get(symbol)) is not None:
            heappush(heap, (rank, left))
        if (rank := ranks[symbol].get(symbols[right])) is not None:
            heappush(heap, (rank, node))
    return length - n_merges


def _read_vocabulary(path: str) -> tuple[list[dict[int, int]], list[int], list[str]]:
    """Load the merge ranks, merged symbols and special tokens from a tokenizer file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level_bpe(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    symbols = {
        character: byte for byte, character in enumerate(_bytes_to_unicode())
    } | {"": _SENTINEL_SYMBOL}
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    merged_symbols = [
        symbols.setdefault(left + right, len(symbols)) for left, right in pairs
    ]
    ranks: list[dict[int, int]] = [{} for _ in symbols]
    for rank, (left, right) in enumerate(pairs):
        ranks[symbols[left]][symbols[right]] = rank
    return ranks, merged_symbols, [token["content"] for token in config["added_tokens"]]


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]
