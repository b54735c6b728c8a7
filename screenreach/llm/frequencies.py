"""Document frequencies for all hashes in a corpus, shuffling about five bytes per hash.

A corpus has billions of shingles or anchors, so one Spark row per hash would be many times larger
than the corpus itself. Instead, rows are partitioned into blocks of a few megabytes. Each block
sends its distinct hashes once, packed by bucket, and receives the totals in the same order. Even a
hash that occurs in a third of all documents therefore costs only one entry per block.

Hashes are truncated for the shuffle, so a few collide and are counted together. Frequencies are
therefore never underestimated, and equal hashes always get the same frequency.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from screenreach.llm.arrays import (
    to_binary_array,
    is_run_start,
    flatten,
    argsort_hashes,
    find_run_offsets,
    sum_segments,
)
from screenreach.scratch import configure_workers
from screenreach.session import get_shuffle_partitions

BLOCK_BYTES = 3 << 20
BLOCKS_PER_BUCKET = 1.5

# Frequencies are quantised to one byte: 0 for a single document, then this many levels per doubling.
LEVELS_PER_DOUBLING = 3


def level_to_max_doc_count(levels: np.ndarray) -> np.ndarray:
    """Return the maximum document count represented by each frequency level."""
    return 2.0 ** (levels / LEVELS_PER_DOUBLING)


def block_count(rows: DataFrame, column: str, block_bytes: int) -> int:
    """Compute the block count from a column's size. Small tables get smaller blocks to use all cores."""
    total_bytes = rows.agg(F.sum(octet_length(column))).first()[0] or 1
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(total_bytes / block_bytes),
        min(math.ceil(16 * total_bytes / block_bytes), 3 * num_cores),
    )


def group_round_robin(rows: DataFrame, number: str) -> GroupedData:
    """Group by an integer column, partitioning groups round-robin to avoid hash partition skew."""
    return rows.repartitionById(
        get_shuffle_partitions(rows.sparkSession), number
    ).groupBy(number)


class BlockHashes(NamedTuple):
    """A block's hashes, their document indices in ascending order, and optional metadata."""

    hashes: np.ndarray
    holders: np.ndarray
    details: tuple = ()


class _Tally(NamedTuple):
    """A block's hash sort order, run offsets, and mask of first occurrences per document."""

    order: np.ndarray
    bounds: np.ndarray
    new_holder: np.ndarray

    @classmethod
    def of(cls, block_hashes: BlockHashes) -> "_Tally":
        order = argsort_hashes(block_hashes.hashes)
        sorted_hashes = block_hashes.hashes[order]
        return cls(
            order,
            find_run_offsets(sorted_hashes),
            is_run_start(sorted_hashes, block_hashes.holders[order]),
        )


def _build_frequency_requests(
    block: int, block_hashes: BlockHashes, buckets: int
) -> pa.Table:
    hash_runs = _Tally.of(block_hashes)
    distinct_hashes = block_hashes.hashes[hash_runs.order[hash_runs.bounds[:-1]]]
    doc_counts = np.minimum(
        sum_segments(hash_runs.new_holder, hash_runs.bounds), np.iinfo(np.uint16).max
    )
    bucket_ids = ((distinct_hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int32)
    bucket_offsets = find_run_offsets(bucket_ids)
    return pa.table(
        {
            "block": np.full(len(bucket_offsets) - 1, block, np.int32),
            "bucket": bucket_ids[bucket_offsets[:-1]],
            "keys": to_binary_array(distinct_hashes.astype(np.uint32), bucket_offsets),
            "holders": to_binary_array(doc_counts.astype(np.uint16), bucket_offsets),
        }
    )


def _build_frequency_responses(requests: pa.Table) -> pa.Table:
    keys, request_offsets = flatten(requests["keys"], np.uint32)
    order = argsort_hashes(keys.astype(np.uint64) << 32)
    run_offsets = find_run_offsets(keys[order])
    doc_counts = sum_segments(
        flatten(requests["holders"], np.uint16)[0][order], run_offsets
    )
    key_levels = np.ceil(
        LEVELS_PER_DOUBLING * np.log2(doc_counts, dtype=np.float32)
    ).astype(np.uint8)
    levels = np.empty(len(keys), np.uint8)
    levels[order] = np.repeat(key_levels, np.diff(run_offsets))
    return requests.select(["block", "bucket"]).append_column(
        "levels", to_binary_array(levels, request_offsets)
    )


def map_with_frequencies(
    rows: DataFrame,
    content: str,
    spread_by: list[Column | str],
    extract_hashes: Callable[[pa.Table], BlockHashes],
    transform_block: Callable[
        [pa.Table, BlockHashes, np.ndarray, np.ndarray], pa.Table
    ],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Transform blocks of rows using the corpus-wide document frequencies of their hashes.

    Blocks are sized by the ``content`` column. ``transform_block`` receives a block, its
    ``extract_hashes`` result, each hash's frequency level, and a mask marking the first occurrence
    of each hash within its document.
    """
    configure_workers(rows.sparkSession)
    num_blocks = block_count(rows, content, block_bytes)
    num_buckets = math.ceil(num_blocks / BLOCKS_PER_BUCKET)
    # Both passes must see a block's rows in the same order, regardless of shuffle order.
    sort_keys = [(name, "ascending") for name in rows.columns]

    def request_frequencies(block: pa.Table) -> pa.Table:
        return _build_frequency_requests(
            block["block"][0].as_py(),
            extract_hashes(block.sort_by(sort_keys)),
            num_buckets,
        )

    def apply_frequencies(block: pa.Table, responses: pa.Table) -> pa.Table:
        block = block.sort_by(sort_keys)
        block_hashes = extract_hashes(block)
        hash_runs = _Tally.of(block_hashes)
        hash_levels = flatten(responses.sort_by("bucket")["levels"])[0]
        levels = np.empty(len(block_hashes.hashes), np.uint8)
        is_first = np.empty(len(block_hashes.hashes), bool)
        levels[hash_runs.order] = np.repeat(hash_levels, np.diff(hash_runs.bounds))
        is_first[hash_runs.order] = hash_runs.new_holder
        return transform_block(block, block_hashes, levels, is_first)

    block_id = pmod(xxhash64(*spread_by), lit(num_blocks)).cast("int")
    grouped_blocks = group_round_robin(rows.withColumn("block", block_id), "block")
    requests_df = grouped_blocks.applyInArrow(
        request_frequencies, "block int, bucket int, keys binary, holders binary"
    )
    responses_df = group_round_robin(requests_df, "bucket").applyInArrow(
        _build_frequency_responses, "block int, bucket int, levels binary"
    )
    return grouped_blocks.cogroup(
        group_round_robin(responses_df, "block")
    ).applyInArrow(apply_frequencies, schema)
