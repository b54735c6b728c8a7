"""Neighbour search over the occupied cells of an integer grid.

Cells are indexed in a hierarchy of boxes whose side length doubles at each level. A cell's search
radius comes from the lowest level at which its box has enough rows, so it is small in dense
regions and large only for outliers. Outliers are sparse by definition, so few of them share a
box, and the number of pairs compared stays linear in the number of cells.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    dense_rank,
    explode,
    get,
    lit,
    sequence,
    struct,
    when,
)

from screenreach.operators.ranking import top_n_per_group
from screenreach.session import get_shuffle_partitions


def to_grid_key(coordinates: Iterable[Column | str]) -> Column:
    """Encode integers as a string key, which Spark sorts and joins much faster than a struct."""
    return concat_ws(",", *coordinates)


def _box_index(offset: Column) -> Column:
    return call_function("shiftright", offset, col("level"))


def _explode_levels(
    cells: DataFrame, offsets: dict[str, Column], levels: Iterable[int]
) -> DataFrame:
    """Return one row per cell and level, with the ``box`` containing the cell at that level."""
    box_key = to_grid_key(["level", *map(_box_index, offsets.values())])
    return cells.withColumn("level", explode(lit(sorted(levels)))).withColumn(
        "box", box_key
    )


def _find_min_levels(
    cells: DataFrame, offsets: dict[str, Column], max_level: int, min_rows: int
) -> DataFrame:
    """Find the lowest level where each cell's box has ``min_rows`` rows, up to the root level."""
    sparse = (
        top_n_per_group(
            _explode_levels(cells, offsets, range(max_level + 1)),
            "box",
            ["cell"],
            min_rows,
        )
        .withColumn("box_rows", F.sum("rows").over(Window.partitionBy("box")))
        .filter((col("box_rows") < min_rows) & (col("level") < max_level))
    )
    # An explicit partition count stops Spark coalescing partitions before the much larger search.
    return (
        cells.select("cell", *offsets, lit(0).alias("level"))
        .union(sparse.select("cell", *offsets, col("level") + 1))
        .repartition(get_shuffle_partitions(cells.sparkSession), "cell")
        .groupBy("cell", *offsets)
        .agg(F.max("level").alias("home_level"))
    )


def find_nearby_cells(
    cells: DataFrame, axes: Sequence[str], min_rows: int, margin: int
) -> DataFrame:
    """Pair each ``cell`` with every ``other`` cell that could contain one of its nearest rows.

    ``cells`` has one row per cell: its key as ``cell``, a long column per axis, and its row count
    as ``rows``. In the result, ``other`` is such a row as a struct and ``gap`` is the squared
    distance. ``core`` flags the nearest cells, including the cell itself, needed to reach
    ``min_rows`` rows. The remaining pairs exceed the largest core ``gap`` by less than ``margin``.
    """
    bounds = cells.agg(
        *[agg_fn(axis) for axis in axes for agg_fn in (F.min, F.max)]
    ).first()
    lows, highs = ([bound or 0 for bound in bounds[start::2]] for start in (0, 1))
    offsets = {axis: col(axis) - low for axis, low in zip(axes, lows)}
    max_level = max(high - low for low, high in zip(lows, highs)).bit_length()

    # The diagonal of a cell's box at home_level bounds the distance to its core cells. Boxes twice
    # as wide as the search radius cover the search range with at most two boxes per axis.
    max_sq_distances = [
        len(axes) * (2**level - 1) ** 2 + margin for level in range(max_level + 1)
    ]
    radii = [math.isqrt(max_sq_distance) for max_sq_distance in max_sq_distances]
    search_levels = [min((2 * radius - 1).bit_length(), max_level) for radius in radii]
    level_params = {
        "max_gap": list(map(float, max_sq_distances)),
        "radius": radii,
        "level": search_levels,
    }
    probes = _find_min_levels(cells, offsets, max_level, min_rows).withColumns(
        {name: get(lit(values), "home_level") for name, values in level_params.items()}
    )
    radius = col("radius")
    for axis, offset in offsets.items():
        box_indices = sequence(_box_index(offset - radius), _box_index(offset + radius))
        probes = probes.withColumn(f"{axis}_index", explode(box_indices))
    box_key = to_grid_key(["level", *[f"{axis}_index" for axis in axes]])
    probes = probes.select("cell", *axes, "max_gap", box_key.alias("box"))

    candidates = _explode_levels(cells, offsets, set(search_levels))
    candidates = candidates.select("box", struct(*cells.columns).alias("other"))
    sq_distance = sum(F.pow(col(axis) - col(f"other.{axis}"), 2) for axis in axes)
    pairs = candidates.join(probes, "box").withColumn("gap", sq_distance)
    return _prune_cell_pairs(
        pairs.filter(col("gap") <= col("max_gap")), min_rows, margin
    )


def _prune_cell_pairs(pairs: DataFrame, min_rows: int, margin: int) -> DataFrame:
    """Keep each cell's core pairs and those within ``margin`` of the largest core ``gap``."""
    cell_window = Window.partitionBy("cell")
    row_count = col("other.rows")

    # Squared distances are integers, so at most min_rows + margin distinct values are needed.
    # Spark applies this limit before the shuffle, which keeps an outlier's group small.
    ranked = pairs.withColumn("ring", dense_rank().over(cell_window.orderBy("gap")))
    ranked = ranked.filter(col("ring") <= min_rows + margin)

    preceding_rows = (
        F.sum(row_count).over(cell_window.orderBy("gap", "other.cell")) - row_count
    )
    max_core_sq_distance = F.max(when(col("core"), col("gap"))).over(cell_window)
    return (
        ranked.withColumn("core", preceding_rows < min_rows)
        .withColumn("reach", max_core_sq_distance + margin)
        .filter(col("core") | (col("gap") < col("reach")))
        .select("cell", "other", "gap", "core")
    )
