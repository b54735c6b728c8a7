"""Split blocks of texts into words on ASCII whitespace (space and 0x09 to 0x0D)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from screenreach.llm.arrays import (
    GOLDEN_RATIO_64,
    LEADING_BYTE_MASKS,
    flatten,
    mix64,
    read_8_byte_windows,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sum_segments,
)


class Words(NamedTuple):
    """Words stored in a flat byte buffer.

    Word ``i`` is ``data[bounds[i]:bounds[i + 1]]``, and text ``j`` starts at word ``offsets[j]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Null texts produce no words."""
        data, offsets = flatten(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_word_start = is_word_byte.copy()
        is_word_start[1:] &= ~is_word_byte[:-1]
        text_starts = offsets[offsets < len(data)]
        is_word_start[text_starts] = is_word_byte[text_starts]
        word_bytes = data[is_word_byte]
        bounds = np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes))
        return cls(
            word_bytes, bounds, np.searchsorted(np.flatnonzero(is_word_start), offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lengths = np.diff(self.bounds)
        windows = read_8_byte_windows(self.data)
        hashes = mix64(
            windows[self.bounds[:-1]] & LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        chunk_offsets = lengths_to_offsets((lengths[long_words] - 1) // 8)
        parents = offsets_to_parent_indices(chunk_offsets)
        word_ids = long_words[parents]
        byte_offsets = 8 * (np.arange(chunk_offsets[-1]) - chunk_offsets[parents] + 1)
        masks = LEADING_BYTE_MASKS[np.minimum(lengths[word_ids] - byte_offsets, 8)]
        chunks = (
            windows[self.bounds[word_ids] + byte_offsets] & masks
        ) + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64
        hashes[long_words] += sum_segments(mix64(chunks), chunk_offsets, np.uint64)
        return mix64(hashes + lengths.view(np.uint64))
