"""Approximate nearest neighbour search over training rows, using multi-pass sorted blocking.

Neighbours tend to differ in one or two numeric features, or in one category. The rows are sorted
in several orders, each keeping one such kind of neighbour close together, and each order is split
into fixed-size blocks (the ``stretch`` column). Rows are compared only within a block, so the work
per row is independent of dataset size, and a large group of duplicates just spans several blocks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    floor,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from screenreach.model.features import CATEGORIES, MEASURES
from screenreach.model.folds import ROW_KEY
from screenreach.operators.ranking import number_rows
from screenreach.scratch import configure_workers

SEARCH_BLOCK_ROWS = 512

# Leading columns of each sort order. Age, the highest-cardinality numeric feature, comes last.
_LEADING_SORT_COLUMNS = (
    ("district", "edu", "eco", "age"),
    ("district", "latest_result", "age"),
    ("edu", "eco", "age"),
    ("latest_result", "exam_count", "threshold", "age"),
    ("age",),
)


def _sort_key(leading: tuple[str, ...]) -> Column:
    names = [
        *leading,
        *[name for name in (*MEASURES, *CATEGORIES) if name not in leading],
    ]
    return array(
        *[xxhash64(name) if name in CATEGORIES else col(name) for name in names]
    )


def _find_nearest_in_block(count: int, stretch: pa.Table) -> pa.Table:
    rows = stretch.sort_by("place")["row"].combine_chunks()
    sq_distances = np.zeros((len(rows), len(rows)))
    for name in MEASURES:
        values = rows.field(name).to_numpy().astype(np.float64)
        sq_distances += (values[:, None] - values) ** 2
    for name in CATEGORIES:
        codes = rows.field(name).dictionary_encode().indices.fill_null(-1).to_numpy()
        non_null = (codes >= 0).astype(np.int8)
        sq_distances += (codes[:, None] != codes) * (non_null[:, None] + non_null)
    np.fill_diagonal(sq_distances, np.inf)
    count = min(count, len(rows) - 1)
    row_idx = np.repeat(np.arange(len(rows)), count)
    neighbour_idx = sq_distances.argpartition(count)[:, :count].ravel()
    matches = {
        "distance": np.sqrt(sq_distances[row_idx, neighbour_idx]),
        "neighbour": rows.take(neighbour_idx),
    }
    return pa.table({"row": rows.take(row_idx), **matches})


def with_near_neighbours(rows: DataFrame, count: int) -> DataFrame:
    """Approximate ``with_neighbours``: distances are exact, but a few neighbours may be missed."""
    configure_workers(rows.sparkSession)
    num_rows = rows.count()
    block_size = max(SEARCH_BLOCK_ROWS, count + 1)
    sort_keys = posexplode(array(*map(_sort_key, _LEADING_SORT_COLUMNS))).alias(
        "order", "key"
    )
    keyed = rows.select(
        struct("*").alias("row"), xxhash64(*ROW_KEY).alias("tiebreak"), sort_keys
    )
    numbered = number_rows(keyed, ["order", "key", "tiebreak", "row"], "place")
    # The last block of each sort order includes the remainder, so no block is too small.
    block_id = least(
        floor(col("place") % num_rows / block_size), lit(num_rows // block_size - 1)
    )

    row_type = keyed.schema["row"].dataType
    schema = (
        StructType()
        .add("row", row_type)
        .add("distance", "double")
        .add("neighbour", row_type)
    )
    find_nearest = partial(_find_nearest_in_block, count)
    candidates = (
        numbered.select("order", block_id.alias("stretch"), "place", "row")
        .groupBy("order", "stretch")
        .applyInArrow(lambda stretch: find_nearest(stretch), schema)
    )
    match = when(col("distance").isNotNull(), struct("distance", "neighbour"))
    singleton = keyed.select("row").filter(lit(num_rows == 1))
    return (
        candidates.unionByName(singleton, allowMissingColumns=True)
        .groupBy("row")
        .agg(F.slice(sort_array(collect_set(match)), 1, count).alias("neighbours"))
    )
