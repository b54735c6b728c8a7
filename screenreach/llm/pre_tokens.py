"""Splitting and caching of pre-tokens: text spans whose encoding does not depend on context."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from screenreach.llm.arrays import (
    GOLDEN_RATIO_64,
    LEADING_BYTE_MASKS,
    to_binary_array,
    flatten,
    read_8_byte_windows,
    lengths_to_offsets,
)

MAX_CACHED_PRE_TOKENS = 340_000
MAX_CACHED_PRE_TOKEN_LENGTH = 32

# A hash table key consists of the pre-token's bytes followed by its length.
MAX_KEY_BYTES = 15
IDS_PER_SLOT = 7


def sanitise_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def mark_pre_token_starts(data: np.ndarray, split_table: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts, looked up in ``split_table[previous byte, byte]``."""
    is_start = np.zeros(len(data), bool)
    is_start[1:] = split_table.reshape(-1)[data[:-1].astype(np.uint16) << 8 | data[1:]]
    return is_start


def split(
    data: np.ndarray, offsets: np.ndarray, split_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pre-token offsets into ``data`` and the text offsets into those pre-tokens."""
    is_start = np.append(mark_pre_token_starts(data, split_table), True)
    is_start[offsets] = True
    pre_token_offsets = np.flatnonzero(is_start)
    return pre_token_offsets, np.searchsorted(pre_token_offsets, offsets)


def compute_cache_keys(
    data: np.ndarray, offsets: np.ndarray, slot_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pre-token's hash slot and the low and high halves of its key.

    Pre-tokens longer than ``MAX_KEY_BYTES`` never match a stored key.
    """
    windows = read_8_byte_windows(data)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), MAX_KEY_BYTES + 1)
    key_lo = windows[starts] & LEADING_BYTE_MASKS[np.minimum(sizes, 8)]
    key_hi = (
        windows[starts + 8] & LEADING_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
        | sizes.view(np.uint64) << 56
    )
    hashes = key_lo + key_hi * GOLDEN_RATIO_64
    slots = (hashes ^ hashes >> 32) * GOLDEN_RATIO_64 >> (64 - slot_bits)
    return slots.view(np.int64), key_lo, key_hi


class WorkerCache(dict):
    """Per-worker cache of short pre-token encodings that stops adding entries once full."""

    def __init__(
        self,
        encode: Callable[[str], int | bytes],
        result: pa.DataType,
        size: int = MAX_CACHED_PRE_TOKENS,
    ) -> None:
        super().__init__()
        self._encode = encode
        self._result = result
        self._size = size

    def __missing__(self, pre_token: bytes) -> int | bytes:
        encoded = self._encode(pre_token.decode())
        if len(self) < self._size and len(pre_token) <= MAX_CACHED_PRE_TOKEN_LENGTH:
            self[pre_token] = encoded
        return encoded

    def encode_all(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode a binary column with one lookup per distinct value."""
        dict_array = pre_tokens.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(list(map(self.__getitem__, distinct)), self._result).take(
            dict_array.indices
        )


class RecentIdCache:
    """Fixed-size, direct-mapped cache of token ids for a worker's recent short pre-tokens.

    A new pre-token evicts the entry in its slot, so the cache adapts to vocabulary drift across
    the corpus. Lookups compare full keys, and all of a block's cache misses are passed to
    ``encode`` in a single call.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_token_id: int, slot_bits: int
    ) -> None:
        id_dtype = np.min_scalar_type(max_token_id)
        entry_dtype = [
            ("front", "u8"),
            ("back", "u8"),
            ("count", id_dtype),
            ("ids", id_dtype, IDS_PER_SLOT),
        ]
        self._entries = np.zeros(1 << slot_bits, entry_dtype)
        self._encode, self._slot_bits = encode, slot_bits

    def encode_all(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each value of a binary column as packed little-endian 32-bit token ids."""
        dict_array = pre_tokens.dictionary_encode()
        slots, key_lo, key_hi = compute_cache_keys(
            *flatten(dict_array.dictionary), self._slot_bits
        )
        entries = self._entries.take(slots)
        is_hit = (entries["front"] == key_lo) & (entries["back"] == key_hi)
        counts = entries["count"] * is_hit
        ids = entries["ids"][np.arange(IDS_PER_SLOT) < counts[:, None]]
        cached_ids = to_binary_array(ids.astype("<u4"), lengths_to_offsets(counts))
        new_ids = self._learn(dict_array.dictionary.filter(~is_hit))
        indices = np.where(
            is_hit, np.arange(len(is_hit)), len(is_hit) + np.cumsum(~is_hit) - 1
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(
            indices[dict_array.indices.to_numpy()]
        )

    def _learn(self, pre_tokens: pa.Array) -> pa.Array:
        encoded = self._encode(pre_tokens)
        (data, offsets), (ids, id_offsets) = flatten(pre_tokens), flatten(
            encoded, "<u4"
        )
        counts = np.diff(id_offsets)
        cacheable = (np.diff(offsets) <= MAX_KEY_BYTES) & (counts <= IDS_PER_SLOT)
        slots, key_lo, key_hi = (
            part[cacheable]
            for part in compute_cache_keys(data, offsets, self._slot_bits)
        )
        entries = np.zeros(len(slots), self._entries.dtype)
        entries["front"], entries["back"], entries["count"] = (
            key_lo,
            key_hi,
            counts[cacheable],
        )
        entries["ids"][np.arange(IDS_PER_SLOT) < counts[cacheable, None]] = ids[
            np.repeat(cacheable, counts)
        ]
        self._entries.put(slots, entries)
        return encoded
