"""Exact k-nearest neighbour search over training rows, using equi-joins instead of a cross join.

The squared distance between two feature vectors has two parts. The numeric features give the
squared distance (``gap``) between two grid cells. Each category that differs adds 2, or 1 if one
side is null. So every neighbour is in a nearby cell and differs in one of eight category subsets.

Each row is indexed in eight buckets (the ``shelf`` column), one per subset of ignored categories,
and a bucket keeps only as many rows as a search can use. Rows with identical features share one
query ``point``, which is searched once. A point first probes the buckets of its nearest cells to
get an upper bound on the neighbour distance, then only those remaining buckets that could contain
a closer row. The denser the data, the fewer buckets are probed.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from screenreach.model.features import CATEGORIES, MEASURES
from screenreach.model.folds import ROW_KEY
from screenreach.model.grid import to_grid_key, find_nearby_cells
from screenreach.operators.joins import Lookup, salted_join
from screenreach.operators.ranking import top_n_per_group
from screenreach.session import run_in_parallel, materialise, get_shuffle_partitions

# Maximum contribution of the categorical features to a squared distance.
CATEGORY_MARGIN = 2 * len(CATEGORIES)

# Category subsets are bitmasks: ``ignored`` by a bucket, or ``stated`` (non-null) in a row.
_BITS = {category: 1 << index for index, category in enumerate(CATEGORIES)}


def _to_category_mask(conditions: dict[str, Column]) -> Column:
    return sum(
        when(condition, _BITS[name]).otherwise(0)
        for name, condition in conditions.items()
    )


def _count_ignored(category_mask: Column) -> Column:
    return bit_count(col("ignored").bitwiseAND(category_mask))


def _bucket_key(cell: Column | str, ignored_mask: Column) -> Column:
    """Build a string key from a cell and the row's non-ignored category values."""
    values = [
        when(
            ignored_mask.bitwiseAND(bit) == 0, concat_ws("=", lit(""), name)
        ).otherwise("*")
        for name, bit in _BITS.items()
    ]
    return concat_ws("|", cell, *values)


def _explode_buckets(rows: DataFrame, cell: str) -> DataFrame:
    """Emit each row once per ``ignored`` mask, with its bucket key for ``cell`` as ``shelf``."""
    all_masks = explode(sequence(lit(0), lit(sum(_BITS.values()))))
    return rows.withColumn("ignored", all_masks).withColumn(
        "shelf", _bucket_key(cell, col("ignored"))
    )


def _build_bucket_index(representatives: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` rows per bucket. Rows with nulls rank first, as they add less distance."""
    order_by = [bit_count("stated"), "tiebreak", "row"]
    return top_n_per_group(
        _explode_buckets(representatives, "cell"), "shelf", order_by, k
    ).select(
        "shelf",
        "tiebreak",
        col("row").alias("neighbour"),
        _count_ignored(col("stated")).alias("neighbour_cost"),
    )


def _probe_buckets(probes: DataFrame, bucket_index: DataFrame) -> DataFrame:
    """Return each point's candidates whose squared distance (``cost``) is below its ``bound``."""
    sq_distance = col("gap") + _count_ignored(col("stated")) + col("neighbour_cost")
    mismatch_mask = _to_category_mask(
        {name: ~col(name).eqNullSafe(col(f"neighbour.{name}")) for name in CATEGORIES}
    )
    # A row is in several buckets, so match only the one ignoring exactly the differing categories.
    return (
        probes.join(bucket_index, "shelf")
        .filter((mismatch_mask == col("ignored")) & (sq_distance < col("bound")))
        .select("point", sq_distance.alias("cost"), "tiebreak", "neighbour")
    )


def _cost_lower_bound() -> Column:
    """Return a lower bound on the squared distance to any row in a probed bucket.

    An ignored category adds 2, unless it is null for the point or for some row of the other cell.
    """
    non_null_mask = col("stated").bitwiseAND(col("always_stated"))
    return col("gap") + bit_count("ignored") + _count_ignored(non_null_mask)


def _find_candidate_cells(representatives: DataFrame, k: int) -> Lookup:
    """Find the ``other`` cells near each cell, with a mask of their never-null categories."""
    axes = [col(f"row.{name}").cast("long").alias(name) for name in MEASURES]
    cells = representatives.groupBy("cell", *axes).agg(
        F.count("*").alias("rows"), bit_and("stated").alias("always_stated")
    )
    nearby_cells = find_nearby_cells(
        materialise(cells), MEASURES, k, CATEGORY_MARGIN
    ).select(
        "cell", "gap", "core", col("other.cell").alias("other"), "other.always_stated"
    )
    return Lookup.measure(materialise(nearby_cells), "cell")


def _find_nearest_per_point(representatives: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest rows to each point, including the point's own rows."""
    spark = representatives.sparkSession
    bound = col("bound")
    nearby_cells, bucket_index = run_in_parallel(
        spark,
        lambda: _find_candidate_cells(representatives, k),
        lambda: materialise(_build_bucket_index(representatives, k)),
    )

    def build_probes(points: DataFrame, cell_filter: Column) -> DataFrame:
        # Probing fans out the rows, so Spark must not coalesce partitions based on the input size.
        repartitioned = points.repartition(get_shuffle_partitions(spark), "point")
        return _explode_buckets(
            nearby_cells.attach(repartitioned, spread_by=["point"]).filter(cell_filter),
            "other",
        )

    def select_nearest(candidates: DataFrame) -> DataFrame:
        return top_n_per_group(
            candidates, "point", ["cost", "tiebreak", "neighbour"], k
        )

    points = representatives.filter(col("rank") == 1).select(
        "point", "cell", "stated", *CATEGORIES
    )
    core_probes = build_probes(points.withColumn("bound", lit(math.inf)), col("core"))
    core_matches = materialise(
        select_nearest(_probe_buckets(core_probes, bucket_index))
    )

    bounds = core_matches.filter(col("rank") == k).select(
        "point", col("cost").alias("bound")
    )
    margin_probes = build_probes(
        points.join(bounds, "point"), ~col("core") & (col("gap") < bound)
    )
    margin_matches = _probe_buckets(
        margin_probes.filter(_cost_lower_bound() < bound), bucket_index
    )
    return select_nearest(core_matches.drop("rank").unionByName(margin_matches))


def with_neighbours(rows: DataFrame, count: int) -> DataFrame:
    """Find each row's ``count`` nearest neighbours, or all other rows if there are fewer.

    The result has the input row as the struct ``row``, and ``neighbours``, an array of structs
    with a ``distance`` and the full ``neighbour`` row, nearest first. ``rows`` is read twice.
    """
    k, cell = count + 1, to_grid_key(MEASURES)
    keyed = rows.select(
        cell.alias("cell"),
        _bucket_key(cell, lit(0)).alias("point"),
        *CATEGORIES,
        _to_category_mask({name: col(name).isNotNull() for name in CATEGORIES}).alias(
            "stated"
        ),
        # A hash breaks ties deterministically, without bias towards particular ids.
        xxhash64(*ROW_KEY).alias("tiebreak"),
        struct("*").alias("row"),
    )
    representatives = materialise(
        top_n_per_group(keyed, "point", ["tiebreak", "row"], k)
    )

    match = struct(sqrt("cost").alias("distance"), "neighbour")
    matches = _find_nearest_per_point(representatives, k).groupBy("point")
    matches = matches.agg(sort_array(collect_list(match)).alias("matches"))

    non_self_matches = F.filter(
        "matches", lambda candidate: candidate["neighbour"] != col("row")
    )
    joined = salted_join(keyed, matches, "point", ["tiebreak"], "inner")
    return joined.select("row", F.slice(non_self_matches, 1, count).alias("neighbours"))


def explode_neighbour_pairs(neighbours: DataFrame) -> DataFrame:
    """Return one row per (row, neighbour) pair, with ``neighbour_no`` 1 for the nearest."""
    return neighbours.select(
        "row", posexplode("neighbours").alias("index", "match")
    ).select(
        "row.id",
        "row.call_year",
        (col("index") + 1).alias("neighbour_no"),
        col("match.neighbour.id").alias("neighbour_id"),
        col("match.neighbour.call_year").alias("neighbour_year"),
        "match.distance",
    )
