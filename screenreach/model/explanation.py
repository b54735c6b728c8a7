"""Per-factor contributions to each person's score, using decision path attribution.

Every tree node has a mean outcome. Along a person's decision path, each change in that mean is
attributed to the factor used in the split. Summed over all trees, the contributions and the root
means equal the log-odds exactly.
"""

import json
from collections.abc import Iterator

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    zip_with,
)

from screenreach.model.boosting import ReceptivenessModel
from screenreach.model.features import CATEGORIES, MEASURES

FACTORS = (*MEASURES, *CATEGORIES)


def _compute_leaf_contributions(
    model: ReceptivenessModel, nodes: DataFrame
) -> tuple[float, list]:
    """Return the base log-odds and the per-factor contributions for every leaf of every tree."""
    nodes_by_id = {
        (tree_id, node.id): node
        for tree_id, node in nodes.select("treeID", "nodeData").collect()
    }
    factor_by_slot = dict(enumerate(MEASURES))
    factor_by_slot |= {
        slot: factor for (factor, _), slot in model.layout.code_slots.items()
    }
    # The classifier's log-odds are twice the weighted sum of its trees.
    scales = [2 * weight for weight in model.trees.treeWeights]

    def walk_leaves(
        tree_id: int, node_id: int, contributions: np.ndarray
    ) -> Iterator[list[float]]:
        node = nodes_by_id[tree_id, node_id]
        if node.leftChild < 0:
            yield contributions.tolist()
            return
        factor_mask = np.array(FACTORS) == factor_by_slot.get(
            node.split.featureIndex, "district"
        )
        for child_id in (node.leftChild, node.rightChild):
            delta = scales[tree_id] * (
                nodes_by_id[tree_id, child_id].prediction - node.prediction
            )
            yield from walk_leaves(
                tree_id, child_id, contributions + factor_mask * delta
            )

    base = sum(
        scale * nodes_by_id[tree_id, 0].prediction
        for tree_id, scale in enumerate(scales)
    )
    return base, [
        list(walk_leaves(tree_id, 0, np.zeros(len(FACTORS))))
        for tree_id in range(len(scales))
    ]


def explain(scored: DataFrame, model: ReceptivenessModel, model_dir: str) -> DataFrame:
    """Explain the scores of the model saved in ``model_dir``, with one row per person and factor.

    Only the tree nodes are collected to the driver, and no shuffle is needed.
    """
    base, leaf_contributions = _compute_leaf_contributions(
        model, scored.sparkSession.read.parquet(f"{model_dir}/trees/data")
    )
    lookup = from_json(
        lit(json.dumps(leaf_contributions)), "array<array<array<double>>>"
    )
    leaf_ids = vector_to_array("leaves").cast("array<int>")
    tree_contributions = transform(
        leaf_ids, lambda leaf_id, tree_id: lookup[tree_id][leaf_id]
    )

    def add_contributions(acc: Column, contributions: Column) -> Column:
        return zip_with(acc, contributions, lambda total, x: total + x)

    def build_factor_struct(index: int, name: str) -> Column:
        return struct(
            (-F.abs(col("totals")[index])).alias("strength"),
            lit(index).alias("usual_place"),
            lit(name).alias("factor"),
            col(name).cast("string").alias("factor_value"),
            col("totals")[index].alias("contribution"),
        )

    ranked_factors = sort_array(
        array(*[build_factor_struct(*item) for item in enumerate(FACTORS)])
    )
    return (
        model.trees.transform(model.vectorise(scored), {model.trees.leafCol: "leaves"})
        .withColumn(
            "totals",
            aggregate(tree_contributions, lit([0.0] * len(FACTORS)), add_contributions),
        )
        .select("id", "prob", posexplode_outer(ranked_factors).alias("index", "part"))
        .select(
            *["id", "part.factor", "part.factor_value", "part.contribution"],
            (col("index") + 1).alias("factor_no"),
            lit(base).alias("base"),
            "prob",
        )
    )
