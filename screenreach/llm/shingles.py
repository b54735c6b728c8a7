"""Build each document's set of word shingles, globally ordered with rare shingles first.

A token packs a shingle's frequency level above 56 bits of its hash, so tokens sort in that order.
Shingles unique to one document sort first and can never match, so they are only counted.
"""

import hashlib
import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from screenreach.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_block_slices,
    mix64,
    offsets_to_parent_indices,
    sum_segments,
)
from screenreach.llm.frequencies import (
    BlockHashes,
    level_to_max_doc_count,
    map_with_frequencies,
)
from screenreach.llm.words import Words

HASHED_BYTES = 1 << 18
HASH_BITS = 56

# Initial candidate search: min-hashes used as blocking keys per set, and target sets per slice.
NUM_CANDIDATE_SLICES = 2
CANDIDATE_SLICE_SETS = 48

# Approximate upper bound on the number of tokens in a comparison slice.
SLICE_TOKENS = 1 << 19

_SET_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "tokens": pa.list_(pa.int64()),
        "meetings": pa.list_(pa.int64()),
    }
)


def _hash_shingles(width: int, block: pa.Table) -> BlockHashes:
    texts = pc.ascii_lower(block["text"].combine_chunks())
    hashes = []
    row_indices = []
    for block_slice in iter_block_slices(texts, HASHED_BYTES):
        words = Words.of(texts[block_slice])
        text_ids = offsets_to_parent_indices(words.offsets)
        # Zero-pad each text so that one with fewer than `width` words forms a single shingle.
        positions = np.arange(len(text_ids)) + text_ids * (width - 1)
        padded = np.zeros(len(text_ids) + len(words.offsets) * (width - 1), np.uint64)
        padded[positions] = words.hashes()
        window_hashes = padded
        for shift in range(1, width):
            window_hashes = window_hashes[:-1] * GOLDEN_RATIO_64 + padded[shift:]
        last_start = np.maximum(words.offsets[1:] - width, words.offsets[:-1])
        is_valid_start = np.arange(len(text_ids)) <= last_start[text_ids]
        hashes.append(mix64(window_hashes[positions[is_valid_start]]))
        row_indices.append(
            (text_ids[is_valid_start] + block_slice.start).astype(np.int32)
        )
    return BlockHashes(np.concatenate(hashes), np.concatenate(row_indices))


def _build_set_record(hashes: np.ndarray, levels: np.ndarray) -> dict:
    """Return a set's digest, sorted shared tokens and initial blocking keys (``meetings``)."""
    digest = hashlib.sha256(np.sort(hashes)).digest()[:16]
    weight = max(1 / CANDIDATE_SLICE_SETS, len(hashes) / SLICE_TOKENS)
    hashes = hashes[levels > 0]
    levels = levels[levels > 0]
    tokens = np.sort(levels.astype(np.uint64) << HASH_BITS | hashes >> (64 - HASH_BITS))
    min_indices = np.argpartition(hashes, min(NUM_CANDIDATE_SLICES, len(hashes)) - 1)[
        :NUM_CANDIDATE_SLICES
    ]
    num_slices = np.ceil(weight * level_to_max_doc_count(levels[min_indices])).astype(
        np.uint64
    )
    blocking_keys = (
        hashes[min_indices]
        + mix64(hashes[min_indices] ^ np.frombuffer(digest, np.uint64, 1)) % num_slices
    )
    return {
        "digest": digest,
        "tokens": tokens.view(np.int64),
        "meetings": blocking_keys.view(np.int64),
    }


def _build_ordered_sets(
    threshold: Fraction,
    block: pa.Table,
    held: BlockHashes,
    levels: np.ndarray,
    first: np.ndarray,
) -> pa.Table:
    hashes, levels = held.hashes[first], levels[first]
    offsets = np.searchsorted(held.holders[first], np.arange(len(block) + 1))
    sizes = np.diff(offsets)
    shared_counts = sum_segments(levels > 0, offsets)
    records = [
        (
            _build_set_record(
                hashes[start : start + size], levels[start : start + size]
            )
            if size and n_shared >= math.ceil(threshold * size)
            else {}
        )
        for start, size, n_shared in zip(
            offsets.tolist(), sizes.tolist(), shared_counts.tolist()
        )
    ]
    sets = pa.Table.from_pylist(records, _SET_SCHEMA)
    keys = block.select(["doc_id", "row"]).append_column("size", pa.array(sizes))
    return pa.table(keys.columns + sets.columns, keys.column_names + sets.column_names)


def with_row_hash(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and add a hash of both as ``row``."""
    doc_id = col("doc_id").cast("long")
    return docs.select(doc_id, xxhash64(doc_id, "text").alias("row"), "text")


def shingle_sets(texts_df: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute the shingle set for each row returned by :func:`with_row_hash`.

    Replaces ``text`` with ``size``, ``digest``, ``tokens`` and ``meetings`` (blocking keys). The
    last three are null if a set shares too few shingles with the rest of the corpus to reach the
    threshold with any single document.
    """
    return map_with_frequencies(
        texts_df,
        "text",
        ["row"],
        partial(_hash_shingles, width),
        partial(_build_ordered_sets, threshold),
        "doc_id long, row long, size long, digest binary, tokens array<long>, meetings array<long>",
    )
