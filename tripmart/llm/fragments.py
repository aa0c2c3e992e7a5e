"""Split texts into fragments that tokenize the same way regardless of context.

Most words in a corpus are repeats, so each task splits its texts with vectorized operations and tokenizes each
distinct fragment once. This assumes a tokenizer that splits words from trailing whitespace and punctuation.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 * 2**20
# The cache is cleared once it exceeds this size. ENTRY_BYTES is the approximate overhead per entry.
CACHE_BYTES = 80 * 2**20
ENTRY_BYTES = 150

# UTF-8 lead bytes of non-ASCII whitespace.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# U+00C0 to U+00FF share a lead byte and are all letters, except for the signs U+00D7 and U+00F7.
_ACCENTED_LEAD_BYTE = 0xC3
_NON_LETTER_CONTINUATION_BYTES = (0x97, 0xB7)


class FragmentCache(dict):
    """Applies `compute` to text fragments and memoizes the results within a fixed memory budget.

    Texts are never split inside one of the `special_tokens`, or inside the whitespace before one.
    """

    def __init__(
        self,
        compute: Callable[[str], Any],
        result_type: pa.DataType,
        special_tokens: Sequence[str],
    ) -> None:
        super().__init__()
        self._compute = compute
        self._result_type = result_type
        self._size = 0
        encoded_special_tokens = [token.encode() for token in special_tokens]
        special_token_bytes = set(b"".join(encoded_special_tokens))
        self._gaps = set(b" \n") - special_token_bytes
        self._stops = set(string.punctuation.encode()) - special_token_bytes
        self._is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token[0] for token in encoded_special_tokens),
            ]
        ] = False

    def apply(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """For each slice of `texts`, yield the per-fragment results and each text's offsets into them."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = value_offsets(texts)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(texts):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1,
            )
            chunk = data[offsets[start] : offsets[end]]
            text_offsets = offsets[start : end + 1] - offsets[start]
            splits = self._cuts(chunk, text_offsets)
            fragments = pa.LargeStringArray.from_buffers(
                len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(chunk)
            )
            encoded = fragments.dictionary_encode()
            distinct_fragments = encoded.dictionary.to_numpy(
                zero_copy_only=False
            ).tolist()
            results = pa.array(
                [*map(self.__getitem__, distinct_fragments)], self._result_type
            )
            yield results.take(encoded.indices), np.searchsorted(splits, text_offsets)
            start = end

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split `data`.

        Splits fall at text boundaries, before a word's leading space or newline, and between a letter and punctuation.
        """
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        space_offsets = _find_byte_positions(data[:-1], self._gaps)
        is_split[
            space_offsets[
                self._opens_word[data[space_offsets + 1]] & ~is_split[space_offsets + 1]
            ]
        ] = True
        punct_offsets = _find_byte_positions(data, self._stops)
        prev_bytes = data[punct_offsets - 1]
        lead_bytes = data[np.maximum(punct_offsets - 2, 0)]
        is_accented = (lead_bytes == _ACCENTED_LEAD_BYTE) & ~np.isin(
            prev_bytes, _NON_LETTER_CONTINUATION_BYTES
        )
        is_split[punct_offsets[self._is_letter[prev_bytes] | is_accented]] = True
        return np.flatnonzero(is_split)

    def __missing__(self, fragment: str) -> Any:
        if self._size > CACHE_BYTES:
            self.clear()
            self._size = 0
        self._size += len(fragment) + ENTRY_BYTES
        result = self[fragment] = self._compute(fragment)
        return result


def value_offsets(values: pa.Array) -> np.ndarray:
    """Return the data buffer offsets of a large string or binary array, including the final end offset."""
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )


def _find_byte_positions(data: np.ndarray, target_bytes: set[int]) -> np.ndarray:
    lookup_table = bytes(byte in target_bytes for byte in range(256))
    return np.flatnonzero(np.frombuffer(data.tobytes().translate(lookup_table), bool))
