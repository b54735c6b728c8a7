"""Near-duplicate detection using an exact Jaccard join of word shingles over prefix trees.

Identical sets are deduplicated before the join. The distinct sets are partitioned into tiles of
bounded size, and each tile is joined by :mod:`set_trie`, in two passes:

1. Assign each set to one slice for each of its smallest hashes. This takes linear time and
   connects almost all members of a near-duplicate group, regardless of its size.
2. Apply prefix filtering: similar sets must share a prefix token, so compare the sets wherever a
   prefix token still spans multiple components. No edge between components is missed, and members
   of a large group are never compared with each other.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from screenreach.llm.arrays import find_run_offsets, iter_complete_groups
from screenreach.llm.components import connected_components
from screenreach.llm.crowding import Crowding
from screenreach.llm.set_trie import find_component_links
from screenreach.llm.shingles import SLICE_TOKENS, with_row_hash, shingle_sets
from screenreach.operators.joins import HotKeys, salted_join
from screenreach.scratch import Scratch, store
from screenreach.session import get_shuffle_partitions

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# Lower and upper bounds on the number of sets per slice in the second pass.
MIN_SLICE_SIZE = 32
SLICE_SETS = 256

# Bit flags for a set's kind within a candidate group. Pairs that share a flag can be skipped:
# either they are already connected, or neither can be the smaller set of a similar pair.
_IN_HUB, _TOO_LATE = 1, 2
_KINDS = 4


def _find_tile_links(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in iter_complete_groups(batches, ["tile"]):
        token_sets = list(table["tokens"].to_numpy())
        sizes = table["size"].to_pylist()
        component_ids = table["component"].to_pylist()
        edges = []
        for start, end in pairwise(find_run_offsets(table["tile"].to_numpy())):
            tile = slice(start, end)
            if len(set(component_ids[tile])) > 1:
                edges += find_component_links(
                    token_sets[tile], sizes[tile], component_ids[tile], threshold
                )
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.record_batch({"one": endpoints[:, 0], "other": endpoints[:, 1]})


def _join_tiles(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges connecting the components of all similar sets within each ``tile``."""
    return (
        members.select("tile", "component", "size", "tokens")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_find_tile_links, threshold), "one long, other long")
    )


def _with_component(
    rows: DataFrame, components_df: DataFrame, ids: HotKeys, salt_col: str
) -> DataFrame:
    """Add each ``doc_id``'s component, defaulting to the id itself if it has no edges."""
    lookup_df = components_df.withColumnRenamed("node", "doc_id")
    joined_df = ids.join(rows, lookup_df, ["doc_id"], [salt_col], "left")
    return joined_df.withColumn("component", coalesce("component", "doc_id"))


def _explode_prefix_tokens(
    sets_df: DataFrame, components_df: DataFrame, ids: HotKeys, threshold: Fraction
) -> DataFrame:
    """Return one row per set and prefix token; ``rest`` is the suffix length from that token."""
    min_overlap = ceil(col("size") * threshold.numerator / threshold.denominator).cast(
        "int"
    )
    prefixes_df = sets_df.select(
        "set_id",
        "doc_id",
        "size",
        size("tokens").alias("length"),
        F.slice("tokens", 1, size("tokens") - min_overlap + 1).alias("prefix"),
    )
    return (
        _with_component(prefixes_df, components_df, ids, "set_id")
        .select("*", posexplode("prefix").alias("at", "token"))
        .withColumn("rest", col("length") - col("at"))
        .select("token", "set_id", "component", "size", "rest")
    )


def _build_candidate_groups(prefixes_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to candidate groups so that similar sets in different components share a group.

    Tokens map to the same group (``neighbourhood``) if they have the same minimum set id and the
    same ``hub``, the component in which they occur most often.
    """

    def can_meet_overlap(other_size_col: str) -> Column:
        """Check that the suffix is long enough for the required overlap with a set of that size."""
        scaled_overlap = threshold.numerator * (col("size") + col(other_size_col))
        return (
            col("rest").cast("long") * (threshold.numerator + threshold.denominator)
            >= scaled_overlap
        )

    # At a similar pair's first shared token, the smaller set meets the overlap for its own size.
    component_stats_df = prefixes_df.groupBy("token", "component").agg(
        count("*").alias("sets"),
        F.min("set_id").alias("first_set"),
        F.min(when(can_meet_overlap("size"), col("size"))).alias("smallest"),
    )
    hub_score = col("sets") + 1 / (col("first_set") + 2)
    shared_tokens_df = (
        component_stats_df.groupBy("token")
        .agg(
            count("*").alias("components"),
            max_by("component", hub_score).alias("hub"),
            F.min("first_set").alias("first_set"),
            F.min("smallest").alias("smallest"),
        )
        .filter("components > 1 AND smallest IS NOT NULL")
    )
    hub_flag = when(col("component") == col("hub"), _IN_HUB).otherwise(0)
    kind = hub_flag + when(can_meet_overlap("size"), 0).otherwise(_TOO_LATE)
    return (
        salted_join(prefixes_df, shared_tokens_df, "token", ["set_id"], "inner")
        .filter(can_meet_overlap("smallest"))
        .withColumn("neighbourhood", xxhash64("hub", "first_set"))
        .groupBy("neighbourhood", "set_id", "component", "size")
        .agg(bit_and(kind).alias("kind"))
    )


def _tiles(neighbourhoods: DataFrame) -> DataFrame:
    """Assign one tile per small candidate group, or per slice pair to compare in a large group."""
    # When few candidates remain, use smaller slices so that one task doesn't do most of the work.
    sets_per_task = neighbourhoods.count() / get_shuffle_partitions(
        neighbourhoods.sparkSession
    )
    sets_per_slice = min(max(sets_per_task, MIN_SLICE_SIZE), SLICE_SETS)
    weight = greatest(lit(1 / sets_per_slice), col("size") / SLICE_TOKENS)
    kind = col("kind")
    other_kind = col("other_kind")
    slice_counts = col("slices")
    slices_per_kind = [
        ceil(F.sum(when(kind == kind_id, weight))) for kind_id in range(_KINDS)
    ]
    slice_counts_df = neighbourhoods.groupBy("neighbourhood").agg(
        when(F.sum(weight) > 2, array(*slices_per_kind)).alias("slices")
    )

    slice_id = pmod(xxhash64("set_id"), slice_counts[kind]) * _KINDS + kind
    other_slice_id = col("other_slice") * _KINDS + other_kind
    tile_id = xxhash64(
        "neighbourhood",
        least(slice_id, other_slice_id),
        greatest(slice_id, other_slice_id),
    )
    return (
        salted_join(
            neighbourhoods, slice_counts_df, "neighbourhood", ["set_id"], "inner"
        )
        .withColumn("kind", when(slice_counts.isNull(), 0).otherwise(kind))
        .withColumn("slices", coalesce(slice_counts, lit([1])))
        .withColumn("other_kind", explode(sequence(lit(0), size(slice_counts) - 1)))
        .filter(kind.bitwiseAND(other_kind) == 0)
        .withColumn(
            "other_slice", explode(sequence(lit(0), slice_counts[other_kind] - 1))
        )
        .select(tile_id.alias("tile"), "set_id", "component")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return each row's ``n_shingles`` and ``component_id``, the minimum id in its component.

    Each full text is converted to a set of distinct shingles after ASCII lower-casing. A text with
    too few words becomes a single shingle. Shingles are compared by hash. Two documents are linked
    if their Jaccard similarity is at least ``similarity``, interpreted as an exact decimal.

    Null, empty and blank texts have empty sets and never match. Rows with a null id never match
    either, and have a null component. Rows with the same id share a component and are all returned.
    A heavily duplicated row is compared only once. Empty input returns no rows, and other columns
    are ignored.
    """
    threshold = Fraction(similarity).limit_denominator(10**6)
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the similarity must be above 0 and up to 1."
        )
    texts_df = with_row_hash(docs)
    skew = Crowding.find(texts_df, "doc_id")
    with Scratch(docs.sparkSession) as scratch:
        shingled_df = scratch.store(
            shingle_sets(skew.fold(texts_df), shingle_words, threshold)
        )
        valid_df = shingled_df.dropna(subset=["doc_id", "digest"])
        sets_df = scratch.store(
            valid_df.groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                *[first(name).alias(name) for name in ("size", "tokens", "meetings")],
            )
            .withColumn("set_id", monotonically_increasing_id())
        )
        canonical_ids_df = sets_df.select("digest", col("doc_id").alias("first_id"))
        exact_edges_df = salted_join(
            valid_df.select("digest", "doc_id"), canonical_ids_df, "digest", ["doc_id"]
        )
        initial_tiles_df = sets_df.withColumns(
            {"tile": explode("meetings"), "component": col("doc_id")}
        )
        initial_components_df = connected_components(
            exact_edges_df.drop("digest").union(
                _join_tiles(initial_tiles_df, threshold)
            )
        )

        prefixes_df = scratch.store(
            _explode_prefix_tokens(sets_df, initial_components_df, skew.ids, threshold)
        )
        tiles_df = _tiles(
            scratch.store(_build_candidate_groups(prefixes_df, threshold))
        )
        remaining_edges_df = _join_tiles(tiles_df.join(sets_df, "set_id"), threshold)
        components_df = connected_components(
            initial_components_df.union(remaining_edges_df)
        )
        sizes_df = shingled_df.select("doc_id", "row", "size")
        labelled_df = _with_component(sizes_df, components_df, skew.ids, "row")
        result_df = skew.unfold(labelled_df, texts_df).select(
            "doc_id", "size", "component"
        )
        return store(result_df.toDF("doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the document with the minimum id in each group from :func:`find_near_duplicate_groups`.

    All rows with that id are returned unchanged, as are all unmatched rows.
    """
    duplicates_df = find_near_duplicate_groups(docs, shingle_words, similarity).filter(
        "component_id < doc_id"
    )
    duplicate_ids_df = duplicates_df.select("doc_id").distinct()
    keyed_df = docs.select(col("doc_id").cast("long"), struct("*").alias("document"))
    deduplicated_df = salted_join(
        keyed_df, duplicate_ids_df, "doc_id", [spark_partition_id()], "left_anti"
    )
    return deduplicated_df.select("document.*")
