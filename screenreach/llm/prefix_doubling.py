"""Distributed prefix doubling that ranks passage suffixes by prefixes up to one window long.

A position's initial rank is its first eight bytes. In each round, Spark sorts pairs of a rank and
the rank at a later offset, and a pair's sort position becomes the rank of a prefix up to twice as
long. A position whose prefix occurs in no other document stays unique, so it is discarded along
with every window that contains it (Dementiev et al., "Better external memory suffix array
construction", 2008). Iteration stops when no positions remain or equal ranks imply equal windows.

Positions stay packed by passage between rounds. Each block of passages deduplicates its pairs
before the sort, so even a prefix shared by a third of the corpus adds only one row per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from screenreach.llm.arrays import (
    to_binary_array,
    flatten,
    argsort_hashes,
    mix64,
    read_8_byte_windows,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    sum_segments,
    iter_complete_groups,
)
from screenreach.llm.frequencies import block_count, group_round_robin
from screenreach.scratch import Scratch, configure_workers
from screenreach.sources.tables import create_small_dataframe

SEED_BYTES = 8
BLOCK_BYTES = 1 << 20
RERANKED_ROWS = 1 << 17

# Low bits of a rank that hold its position in a sorted partition. The rest hold the partition id.
_POSITION_BITS = 36

_PAIR_SCHEMA = "left long, right long, slot long, first_doc long, mixed boolean"
_RESPONSE_SCHEMA = "block int, pairs binary, answers binary"
_RANKED_SCHEMA = "block int, doc long, row long, start long, ranks binary"
_SPAN_SCHEMA = "doc long, row long, start long, length long"


def _non_tail_mask(offsets: np.ndarray, tail_size: int) -> np.ndarray:
    """Return a mask that excludes the last ``tail_size`` elements of each passage."""
    lengths = np.column_stack(
        [np.diff(offsets) - tail_size, np.full(len(offsets) - 1, tail_size)]
    )
    return np.repeat(np.tile([True, False], len(lengths)), lengths.ravel())


class _RankPairs(NamedTuple):
    """A block's positions grouped by rank pair, with the offsets of each run of equal pairs."""

    block: pa.Table
    offsets: np.ndarray
    positions: np.ndarray
    left: np.ndarray
    right: np.ndarray
    bounds: np.ndarray

    def answered(self, responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return positions whose pair occurs in multiple documents, and their response values."""
        pair_idx = flatten(responses["pairs"], np.uint32)[0]
        sizes = np.diff(self.bounds)
        shared = np.zeros(len(sizes), bool)
        values = np.zeros(len(sizes), np.int64)
        shared[pair_idx], values[pair_idx] = (
            True,
            flatten(responses["answers"], np.int64)[0],
        )
        return self.positions[np.repeat(shared, sizes)], np.repeat(
            values[shared], sizes[shared]
        )


@dataclass(frozen=True)
class _DoublingRound:
    """One prefix-doubling round. ``shifts`` holds the pair offsets for this and later rounds."""

    shifts: tuple[int, ...]
    from_bytes: bool

    def _ranks(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the current ranks, a mask of active positions and the passage offsets."""
        if not self.from_bytes:
            ranks, offsets = flatten(block["ranks"], np.int64)
            return ranks, ranks != 0, offsets
        data, offsets = flatten(block["ranks"])
        seeds = read_8_byte_windows(data, ">u8")[: len(data)][
            _non_tail_mask(offsets, SEED_BYTES - 1)
        ]
        ranks = (seeds ^ np.uint64(1 << 63)).view(np.int64)
        return (
            ranks,
            np.ones(len(ranks), bool),
            lengths_to_offsets(np.diff(offsets) - SEED_BYTES + 1),
        )

    def _pairs(self, block: pa.Table) -> _RankPairs:
        block = block.sort_by(
            [(name, "ascending") for name in ("doc", "row", "start", "ranks")]
        )
        ranks, active, offsets = self._ranks(block)
        # A window is active if all its parts are. Keep only the positions active windows depend on.
        for shift in self.shifts:
            active[:-shift] &= active[shift:]
        active &= _non_tail_mask(offsets, sum(self.shifts))
        for shift in self.shifts[1:]:
            active[shift:] |= active[:-shift]
        positions = np.flatnonzero(active)
        left = ranks[positions]
        right = ranks[positions + self.shifts[0]]
        order = argsort_hashes(mix64(mix64(left) + right.view(np.uint64)))
        left, right = left[order], right[order]
        return _RankPairs(
            block, offsets, positions[order], left, right, find_run_offsets(left, right)
        )

    def distinct_pairs(self, block: pa.Table) -> pa.Table:
        """Deduplicate a block's pairs, recording the first document and a multi-document flag."""
        pairs = self._pairs(block)
        docs = np.repeat(pairs.block["doc"].to_numpy(), np.diff(pairs.offsets))[
            pairs.positions
        ]
        first_idx = pairs.bounds[:-1]
        last_idx = pairs.bounds[1:] - 1
        return pa.table(
            {
                "left": pairs.left[first_idx],
                "right": pairs.right[first_idx],
                "slot": block["block"][0].as_py() << 32 | np.arange(len(first_idx)),
                "first_doc": docs[first_idx],
                "mixed": docs[first_idx] != docs[last_idx],
            }
        )

    def rerank(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each shared pair's new rank or, in the final round, its first document."""
        next_rank = (TaskContext.get().partitionId() << _POSITION_BITS) + 1
        for table in iter_complete_groups(batches, ["left", "right"], RERANKED_ROWS):
            left, right, slots, docs, multi_doc = (
                column.to_numpy() for column in table.columns
            )
            bounds = find_run_offsets(left, right)
            group_idx = offsets_to_parent_indices(bounds)
            first_doc = np.minimum.reduceat(docs, bounds[:-1])[group_idx]
            shared = np.logical_or.reduceat(
                multi_doc | (docs != first_doc), bounds[:-1]
            )[group_idx]
            values = (next_rank + group_idx if self.shifts[1:] else first_doc)[shared]
            next_rank += len(bounds) - 1

            order = np.argsort(slots[shared])
            slots = slots[shared][order]
            block_offsets = find_run_offsets(slots >> 32)
            yield pa.record_batch(
                {
                    "block": (slots[block_offsets[:-1]] >> 32).astype(np.int32),
                    "pairs": to_binary_array(slots.astype(np.uint32), block_offsets),
                    "answers": to_binary_array(values[order], block_offsets),
                }
            )

    def advance(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Apply the new ranks, using 0 for inactive positions, and drop fully inactive passages."""
        pairs = self._pairs(block)
        positions, new_ranks = pairs.answered(responses)
        ranks = np.zeros(pairs.offsets[-1], np.int64)
        ranks[positions] = new_ranks
        ranks = ranks[_non_tail_mask(pairs.offsets, self.shifts[0])]
        offsets = lengths_to_offsets(np.diff(pairs.offsets) - self.shifts[0])
        ranked = pairs.block.drop_columns("ranks").append_column(
            "ranks", to_binary_array(ranks, offsets)
        )
        return ranked.filter(sum_segments(ranks != 0, offsets) > 0)

    def repeats(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Return runs of windows that occur in an earlier document, with ``length`` in windows."""
        pairs = self._pairs(block)
        positions, first_docs = pairs.answered(responses)
        passage_idx = offsets_to_parent_indices(pairs.offsets)
        docs = pairs.block["doc"].to_numpy()[passage_idx[positions]]
        positions = np.sort(positions[first_docs < docs])
        bounds = find_run_offsets(
            passage_idx[positions], positions - np.arange(len(positions))
        )
        starts = positions[bounds[:-1]]
        matches = pairs.block.select(["doc", "row", "start"]).take(passage_idx[starts])
        start = (
            matches["start"].to_numpy() + starts - pairs.offsets[passage_idx[starts]]
        )
        return pa.table(
            {
                "doc": matches["doc"],
                "row": matches["row"],
                "start": start,
                "length": np.diff(bounds),
            }
        )

    def run(self, state: DataFrame) -> DataFrame:
        """Return the reranked passages, or their repeated spans if this is the final round."""
        finalise, schema = (
            (self.advance, _RANKED_SCHEMA)
            if self.shifts[1:]
            else (self.repeats, _SPAN_SCHEMA)
        )
        blocks = group_round_robin(state, "block")
        responses_df = (
            blocks.applyInArrow(lambda block: self.distinct_pairs(block), _PAIR_SCHEMA)
            .orderBy("left", "right")
            .mapInArrow(self.rerank, _RESPONSE_SCHEMA)
        )
        cogrouped = blocks.cogroup(group_round_robin(responses_df, "block"))
        return cogrouped.applyInArrow(
            lambda block, responses: finalise(block, responses), schema
        )


def find_repeated_spans(
    passages: DataFrame, window_size: int, scratch: Scratch
) -> DataFrame:
    """Return the ``start`` and ``length`` of byte spans whose windows occur in an earlier document.

    Passages with the same ``key`` are colocated in one block, where their pairs are deduplicated.
    If ``passages`` is stored in ``scratch``, it is released after the first round.
    """
    configure_workers(passages.sparkSession)
    shifts, prefix_length = (), SEED_BYTES
    while prefix_length < window_size:
        shifts += (min(prefix_length, window_size - prefix_length),)
        prefix_length += shifts[-1]

    num_blocks = block_count(passages, "bytes", BLOCK_BYTES)
    block_id = pmod("key", lit(num_blocks)).cast("int").alias("block")
    state = passages.select(
        block_id, "doc", "row", "start", col("bytes").alias("ranks")
    )
    for round_idx in range(len(shifts)):
        state = scratch.store(
            _DoublingRound(shifts[round_idx:], from_bytes=not round_idx).run(state)
        )
        scratch.release(passages)
        passages = state
        if state.isEmpty():
            return create_small_dataframe(state.sparkSession, [], _SPAN_SCHEMA)
    return state.withColumn("length", col("length") + window_size - 1)
