"""Uniform random shuffle into exact-size shards, using only built-in Spark functions.

Follows Gustedt, "Efficient sampling of random permutations" (2008). Each partition permutes its
rows, a hypergeometric matrix determines how many go to each shard, the rows are exchanged once,
and each shard permutes the rows it received. Only the matrix is sampled on the driver.
"""

import json
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    spark_partition_id,
    xxhash64,
)

from screenreach.scratch import store
from screenreach.session import get_shuffle_partitions

# The matrix is broadcast, so input partitions are coalesced as needed to stay within this limit.
MAX_MATRIX_CELLS = 1 << 21

# With more shards, coalescing would leave too few tasks. Shards span many files, so few are needed.
MAX_SHARDS = 1024

# Each shard is split into hash buckets (lanes) so that no single task processes a whole shard.
LANES_PER_PARTITION = 8


def _sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, n_draws: int
) -> np.ndarray:
    """Sample ``n_draws`` items without replacement and return the count for each category.

    Selecting each item independently is unbiased, so an oversized sample can replace the
    population and an undersized one can be accepted in full. Unlike NumPy's multivariate
    hypergeometric sampler, this supports populations of over a billion items.
    """
    drawn = np.zeros_like(counts)
    while n_draws:
        sample = rng.binomial(counts, n_draws / counts.sum())
        if sample.sum() > n_draws:
            counts = sample
        else:
            drawn = drawn + sample
            counts = counts - sample
            n_draws = n_draws - sample.sum()
    return drawn


def sample_communication_matrix(
    partition_sizes: list[int], num_shards: int, seed: int
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard in a uniform random permutation."""
    base_size, remainder = divmod(sum(partition_sizes), num_shards)
    capacity = base_size + (np.arange(num_shards) < remainder)
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(partition_sizes), num_shards), np.int64)
    for source, row_count in enumerate(partition_sizes):
        matrix[source] = _sample_hypergeometric(rng, capacity, row_count)
        capacity = capacity - matrix[source]
    return matrix


def _compute_shard_boundaries(
    permuted_df: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Return the exclusive end rank of each shard's rows within each source partition."""
    sizes = dict(sorted(permuted_df.groupBy("source").count().collect()))
    ends = (
        sample_communication_matrix(list(sizes.values()), num_shards, seed)
        .cumsum(axis=1)
        .tolist()
    )
    boundaries_json = json.dumps(
        [{"source": source, "ends": row} for source, row in zip(sizes, ends)]
    )
    parsed = from_json(
        lit(boundaries_json), "array<struct<source: int, ends: array<long>>>"
    )
    return permuted_df.sparkSession.range(0, 1, numPartitions=1).select(inline(parsed))


def shuffle_into_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, uniformly at random.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result is
    deterministic for the same seed, input files and session settings.

    Assignment does not depend on column values, so nulls, empty or long texts and duplicates get
    no special handling. All columns are preserved, except that existing ``shard`` and ``slot``
    columns are replaced. With fewer rows than shards the last shards stay empty, and empty input
    returns no rows.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_SHARDS}.")
    docs = docs.drop("shard", "slot")
    temp_columns = [f"field_{index}" for index in range(len(docs.columns))]
    local_sort_key = xxhash64(lit(seed), monotonically_increasing_id())
    # Materialise so that the counts and the exchange see the same ranks even if tasks are retried.
    permuted_df = store(
        docs.toDF(*temp_columns)
        .coalesce(MAX_MATRIX_CELLS // num_shards)
        .sortWithinPartitions(local_sort_key)
        .withColumn("source", spark_partition_id())
        .withColumn("rank", monotonically_increasing_id() % (1 << 33))
    )

    num_lanes = math.ceil(
        LANES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession) / num_shards
    )
    assigned_df = (
        permuted_df.join(
            broadcast(_compute_shard_boundaries(permuted_df, num_shards, seed)),
            "source",
        )
        .withColumn("shard", size(F.filter("ends", lambda end: end <= col("rank"))))
        .withColumn("key", xxhash64(lit(seed), "source", "rank"))
        .withColumn("lane", pmod("key", lit(num_lanes)))
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    lane_starts_df = (
        assigned_df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", (cumulative_count - col("count")).alias("lane_start"))
    )
    lane_row_number = row_number().over(
        Window.partitionBy("shard", "lane").orderBy("key", "source", "rank")
    )
    return (
        assigned_df.join(broadcast(lane_starts_df), ["shard", "lane"])
        .select(*temp_columns, "shard", col("lane_start") + lane_row_number - 1)
        .toDF(*docs.columns, "shard", "slot")
    )


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write :func:`shuffle_into_shards` output to a new Parquet dataset partitioned by shard."""
    shuffle_into_shards(docs, num_shards, seed).write.parquet(path, partitionBy="shard")
