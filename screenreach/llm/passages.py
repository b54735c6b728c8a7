"""Exact pre-filters that reduce corpus size before suffix ranking.

A passage is a contiguous span of a document, described by ``doc``, ``row``, ``start`` and
``bytes``. It represents the windows fully contained in that span. Two steps prune windows without
changing which document contains a window's first occurrence:

- Identical windows have the same anchor (minimiser), the minimum hash of their fixed-length
  substrings. A window whose anchor occurs in no other document is unique and can be dropped.
- A passage identical to one in an earlier document would get the same ranks at every position.
  Only the earlier passage needs ranking, and the later one is a duplicate in its entirety.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    substr,
    when,
)

from screenreach.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_block_slices,
    is_run_start,
    flatten,
    mix64,
    read_8_byte_windows,
)
from screenreach.llm.frequencies import (
    BLOCK_BYTES,
    BlockHashes,
    level_to_max_doc_count,
    map_with_frequencies,
)

# Very large documents are first split into passages of this many windows to spread them over tasks.
PIECE_WINDOWS = 1 << 18
HASHED_BYTES = 1 << 15

# Duplicate passages are compared in salted groups of up to roughly this many documents. The first
# in each group is kept for the next step, so a very common passage never overloads a single task.
COMPARED_COPIES = 256

_PASSAGE_SCHEMA = "doc long, row long, start long, bytes binary, key long"


class AnchorFilter(NamedTuple):
    """Anchor length and split rate: passages split at one in ``cut_every`` anchors (0 disables)."""

    anchor_bytes: int
    cut_every: int


def split_into_passages(rows: DataFrame, window: int) -> DataFrame:
    """Split each row's ``bytes`` into passages that cover every window exactly once."""
    last_start = octet_length("bytes").cast("long") - window
    start = explode(sequence(lit(0), last_start, lit(PIECE_WINDOWS))).alias("start")
    passage_bytes = substr(
        "bytes", (col("start") + 1).cast("int"), lit(PIECE_WINDOWS + window - 1)
    )
    return (
        rows.filter(last_start >= 0)
        .select("doc", "row", start, "bytes")
        .select("doc", "row", "start", passage_bytes.alias("bytes"))
    )


def _compute_anchors(data: np.ndarray, window: int, anchor_bytes: int) -> np.ndarray:
    """Compute the anchor hash of the sliding window at each position."""
    hashes = read_8_byte_windows(data)[: len(data) - 7] * GOLDEN_RATIO_64
    width = 8
    while width < anchor_bytes:
        shift = min(width, anchor_bytes - width)
        combined = hashes[:-shift] >> 29
        combined ^= hashes[:-shift]
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift:]
        hashes, width = combined, width + shift
    while width < window:
        shift = min(width - anchor_bytes + 1, window - width)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        width = width + shift
    return hashes


def _find_anchor_runs(window: int, anchor_bytes: int, block: pa.Table) -> BlockHashes:
    """Find runs of windows sharing an anchor, with each run's passage index, offset and length."""
    passage_bytes = block["bytes"].combine_chunks()
    runs = []
    for block_slice in iter_block_slices(passage_bytes, HASHED_BYTES):
        data, offsets = flatten(passage_bytes[block_slice])
        anchors = _compute_anchors(data, window, anchor_bytes)
        ends = offsets[1:] - window + 1
        is_boundary = np.append(is_run_start(anchors), True)
        is_boundary[offsets[:-1]] = is_boundary[ends] = True
        run_offsets = np.flatnonzero(is_boundary)
        passage_indices = np.searchsorted(offsets, run_offsets[:-1], "right") - 1
        in_bounds = run_offsets[:-1] < ends[passage_indices]
        starts = run_offsets[:-1][in_bounds]
        passage_indices = passage_indices[in_bounds]
        spans = (
            passage_indices + block_slice.start,
            starts - offsets[passage_indices],
            np.diff(run_offsets)[in_bounds],
        )
        runs.append((mix64(anchors[starts]), *spans))
    hashes, passage_indices, run_starts, run_lengths = map(np.concatenate, zip(*runs))
    doc_indices = np.cumsum(is_run_start(block["doc"].to_numpy()))[passage_indices]
    return BlockHashes(hashes, doc_indices, (passage_indices, run_starts, run_lengths))


def _extract_shared_passages(
    window: int,
    cut_every: int,
    block: pa.Table,
    held: BlockHashes,
    levels: np.ndarray,
    _: np.ndarray,
) -> pa.Table:
    shared_indices = np.flatnonzero(levels)
    anchors = held.hashes[shared_indices]
    passage_indices, run_starts, run_lengths = (
        column[shared_indices] for column in held.details
    )
    is_boundary = is_run_start(
        passage_indices, shared_indices - np.arange(len(shared_indices))
    )
    if cut_every:
        is_boundary |= anchors % cut_every == 0
    boundaries = np.flatnonzero(is_boundary)
    passage_indices = passage_indices[boundaries]
    run_starts = run_starts[boundaries]

    data, offsets = flatten(block["bytes"])
    byte_starts = offsets[passage_indices] + run_starts
    byte_ends = byte_starts + np.add.reduceat(run_lengths, boundaries) + window - 1
    passage_bytes = map(
        data.tobytes().__getitem__, map(slice, byte_starts.tolist(), byte_ends.tolist())
    )
    row_ids = block["row"].to_numpy()[passage_indices]
    num_groups = np.ceil(
        level_to_max_doc_count(np.minimum.reduceat(levels[shared_indices], boundaries))
        / COMPARED_COPIES
    )
    salted_keys = np.minimum.reduceat(anchors, boundaries) + mix64(
        row_ids
    ) % num_groups.astype(np.uint64)
    return pa.table(
        {
            "doc": block["doc"].take(passage_indices),
            "row": row_ids,
            "start": block["start"].to_numpy()[passage_indices] + run_starts,
            "bytes": pa.array(passage_bytes, pa.binary(), size=len(boundaries)),
            "key": mix64(salted_keys).view(np.int64),
        }
    )


def find_shared_passages(
    passages_df: DataFrame, window: int, anchor_filter: AnchorFilter
) -> DataFrame:
    """Return the passage spans whose anchors occur in multiple documents.

    Boundaries are content-defined, so duplicates are split identically. Identical passages get the
    same ``key`` unless they are very common, and overlapping passages often share a key too.
    """
    return map_with_frequencies(
        passages_df.select("doc", "row", "start", "bytes"),
        "bytes",
        ["row", floor(col("start") / PIECE_WINDOWS)],
        partial(_find_anchor_runs, window, anchor_filter.anchor_bytes),
        partial(_extract_shared_passages, window, anchor_filter.cut_every),
        _PASSAGE_SCHEMA,
        # Dense anchors and short passages use more memory per input byte.
        BLOCK_BYTES // (1 if anchor_filter.cut_every > 1 else 3),
    )


def deduplicate_passage_bytes(passages_df: DataFrame) -> DataFrame:
    """Add ``length`` and set ``bytes`` to null for passages duplicated from an earlier document."""
    is_first_doc = col("doc") == F.min("doc").over(Window.partitionBy("key", "bytes"))
    return passages_df.select(
        "doc",
        "row",
        "start",
        octet_length("bytes").cast("long").alias("length"),
        when(is_first_doc, col("bytes")).alias("bytes"),
    )
