"""Test folds, training, persistence and model reports against values computed on collected rows."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_entries, when, xxhash64

from screenreach.errors import ModelError
from screenreach.model import metrics
from screenreach.model.boosting import (
    ReceptivenessModel,
    build_matrix,
    fit_model,
    fit_trees,
)
from screenreach.model.folds import assign_folds
from screenreach.model.oversampling import LabelCounts, balance_classes
from screenreach.plans import lists, modelling, training
from screenreach.plans.loading import load_folds
from screenreach.settings import RULES, ModelSettings, Rules
from screenreach.sources.tables import read_table, create_small_dataframe
from tests.examples import generate_messy_records
from tests.support import (
    SMALL_MODEL,
    to_multiset,
    get_initial_plan,
    run_reference_sql,
    write_tables,
)

THREE_FOLDS = replace(SMALL_MODEL, folds=3)


def compute_auc(rows) -> float:
    positive = np.array([row.prob for row in rows if row.label == 1])[:, None]
    negative = np.array([row.prob for row in rows if row.label == 0])
    return np.mean(positive > negative) + np.mean(positive == negative) / 2


@pytest.fixture(scope="module")
def folds(spark, sample_dir):
    return load_folds(spark, sample_dir, RULES, ModelSettings())


@pytest.fixture(scope="module")
def matrix(folds):
    return build_matrix(folds.learned_from(4), folds.layout)


@pytest.fixture(scope="module")
def model(matrix):
    """Fit the full-size model with production settings."""
    return fit_trees(matrix)


@pytest.fixture(scope="module")
def model_dir(model, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("model"))
    model.save(path)
    return path


@pytest.fixture(scope="module")
def scores(spark, sample_dir, model_dir):
    return modelling.score_invitees(spark, sample_dir, model_dir).collect()


def test_folds_are_balanced_shuffled_and_deterministic(spark, sample_dir, folds):
    folds_df = training.stratified_folds(spark, sample_dir)
    rows = sorted(folds_df.collect())
    assert [row[:3] for row in rows] == sorted(
        (row["id"], row["call_year"], row["label"])
        for row in run_reference_sql("training_set", sample_dir)
    )
    for label in (0, 1):
        folds_in_id_order = [row.fold for row in rows if row.label == label]
        sizes = Counter(folds_in_id_order)
        assert (
            sorted(sizes) == [0, 1, 2, 3, 4]
            and max(sizes.values()) - min(sizes.values()) <= 1
        )
        assert max(Counter(np.diff(folds_in_id_order) % 5).values()) < 0.3 * len(
            folds_in_id_order
        )

    repartitioned_df = folds_df.drop("fold").repartition(5, "call_year")
    assert (
        to_multiset(assign_folds(repartitioned_df))
        == to_multiset(rows)
        == to_multiset(folds.rows.select(folds_df.columns))
    )
    assert to_multiset(
        assign_folds(repartitioned_df, ModelSettings(seed=1))
    ) != to_multiset(rows)


def test_fold_overlap_counts_people_in_multiple_folds(spark, messy_dir):
    rows = training.stratified_folds(spark, messy_dir).collect()
    expected = []
    for fold in range(5):
        other_fold_ids = {row.id for row in rows if row.fold != fold}
        overlaps = [row.id in other_fold_ids for row in rows if row.fold == fold]
        expected.append(
            (fold, len(overlaps), sum(overlaps), sum(overlaps) / len(overlaps))
        )
    assert to_multiset(training.fold_overlap(spark, messy_dir)) == to_multiset(expected)


def test_held_out_auc_is_in_expected_range(folds, model):
    scored_df = model.score(folds.held_out(4))
    auc = metrics.area_under_roc(scored_df, metrics.measure_quality(scored_df))
    assert auc == pytest.approx(compute_auc(scored_df.collect()))
    assert 0.65 < auc < 0.9


def test_trees_respect_max_depth_and_min_leaf_size(folds, matrix, model):
    rows = matrix.vectors.collect()
    majority_count = folds.learned_from(4).filter("label = 0").count()
    assert [sum(row.weight for row in rows if row.label == n) for n in (0, 1)] == [
        majority_count
    ] * 2
    assert len(rows) < 2 * majority_count

    assert model.trees.getNumTrees == 200
    assert max(tree.depth for tree in model.trees.trees) == 4
    leaf_assignments = (
        model.trees.copy().setLeafCol("leaves").transform(matrix.vectors).collect()
    )
    leaf_weights = Counter()
    for row in leaf_assignments:
        leaf_weights.update(dict.fromkeys(enumerate(row.leaves), row.weight))
    assert min(leaf_weights.values()) == 100


def test_loss_curve_ends_at_full_model_loss(folds, model):
    curve = metrics.loss_by_tree_count(model, folds.held_out(4))
    rows = model.score(folds.held_out(4)).collect()
    loss = np.mean([-math.log(row.prob if row.label else 1 - row.prob) for row in rows])
    assert len(curve) == 200 and curve[-1] == pytest.approx(loss)
    assert min(curve) < 0.62


def test_importances_cover_all_features_and_sum_to_one(sample_dir, model):
    rows = metrics.get_feature_importances(model).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (row["slot"], row["feature"])
        for row in run_reference_sql("feature_order", sample_dir)
    )
    assert sum(row.importance for row in rows) == pytest.approx(1)
    for group in ("age", "district", "edu", "eco"):
        assert sum(row.importance for row in rows if row.feature_group == group) > 0.01


def test_model_load_preserves_scores_and_validates_layout(
    spark, folds, model, model_dir
):
    reloaded = ReceptivenessModel.load(spark, model_dir)
    assert to_multiset(reloaded.score(folds.rows)) == to_multiset(
        model.score(folds.rows)
    )
    with pytest.raises(ModelError, match="another feature order"):
        ReceptivenessModel.load(spark, model_dir, Rules(eco_codes=(3, 2, 1, 0, -1)))
    with pytest.raises(ModelError, match="features, but the layout has"):
        ReceptivenessModel.load(spark, model_dir, Rules(eco_codes=(-1, 0, 1, 2)))
    with pytest.raises(ModelError, match="no saved model"):
        ReceptivenessModel.load(spark, f"{model_dir}/elsewhere")


def test_saved_model_scores_only_districts_in_its_vocabulary(
    spark, model, model_dir, tmp_path
):
    known_district = model.layout.vocabulary.table.first().district
    # A model retrained on these records would only see the new district.
    data_dir = write_tables(
        tmp_path,
        exams=[
            ("A", "50", f"臺南市{known_district}", "1000101"),
            ("B", "50", "臺南市新設區", "1000101"),
        ]
        + [("C", "50", "臺南市新設區", "1120101")],
        calls=[("B", "新設區", "3", "111", "2")],
        invitees=[("A",), ("B",)],
    )
    assert [
        row.id for row in modelling.score_invitees(spark, data_dir, model_dir).collect()
    ] == ["A"]


def test_invitee_scores_match_predictions_on_reference_features(
    sample_dir, model, scores
):
    vectors = {row.id: np.zeros(model.layout.width) for row in scores}
    for feature in run_reference_sql("scoring_features", sample_dir):
        vectors[feature["id"]][feature["slot"]] = feature["feature_value"]
    assert len(vectors) == len(scores)
    for row in scores:
        assert (
            row.prob
            == model.trees.predictProbability(Vectors.dense(vectors[row.id]))[1]
        )
        assert row.high_potential == (row.prob > 0.41)

    def mean_prob(*edu_codes: int) -> float:
        return np.mean([row.prob for row in scores if row.edu in edu_codes])

    assert {row.high_potential for row in scores} == {True, False}
    assert mean_prob(6, 7) > mean_prob(1, 2) + 0.1


def test_call_queues_contain_top_scores_per_district(
    spark, sample_dir, model_dir, scores
):
    expected = []
    for district in {row.district for row in scores}:
        ranked = sorted(
            (-row.prob, row.id) for row in scores if row.district == district
        )
        for rank, (neg_prob, person_id) in enumerate(ranked[:50], 1):
            expected.append(
                (district, rank, person_id, -neg_prob, -neg_prob > 0.41, len(ranked))
            )
    queues_df = modelling.district_call_queue(spark, sample_dir, model_dir=model_dir)
    assert to_multiset(queues_df) == to_multiset(expected)


def test_potential_lists_split_scored_entries_at_cutoff(
    spark, sample_dir, model_dir, scores
):
    expected_by_id = {
        row.id: (row.prob, f"{'high' if row.high_potential else 'low'}_potential")
        for row in scores
    }
    entries = [
        row
        for row in run_reference_sql("triage_invitees", sample_dir)
        if row["reason"] == "scored"
    ]
    call_lists_df = lists.potential_call_lists(spark, sample_dir, model_dir=model_dir)
    assert to_multiset(call_lists_df.select("row_seq", "prob", "route")) == to_multiset(
        (row["row_seq"], *expected_by_id[row["id"]]) for row in entries
    )


def test_contributions_sum_to_log_odds(spark, sample_dir, model_dir, scores):
    factors_by_id = defaultdict(list)
    for row in modelling.explain_scores(spark, sample_dir, model_dir).collect():
        factors_by_id[row.id].append(row)
    assert len(factors_by_id) == len(scores)
    edu_contributions = defaultdict(list)
    for person in scores:
        factors = sorted(
            factors_by_id[person.id], key=lambda row: -abs(row.contribution)
        )
        assert [row.factor_no for row in factors] == list(range(1, 8))
        assert all(row.factor_value == str(person[row.factor]) for row in factors)
        log_odds = factors[0].base + sum(row.contribution for row in factors)
        assert log_odds == pytest.approx(
            math.log(person.prob / (1 - person.prob)), abs=1e-9
        )
        edu_contributions[person.edu] += [
            row.contribution for row in factors if row.factor == "edu"
        ]
    high = edu_contributions[6] + edu_contributions[7]
    low = edu_contributions[1] + edu_contributions[2]
    assert np.mean(high) - np.mean(low) > 0.5


@pytest.fixture(scope="module")
def small_folds(spark, messy_dir):
    return load_folds(spark, messy_dir, RULES, THREE_FOLDS)


def test_held_out_rows_do_not_leak_into_training(small_folds):
    is_held_out = col("fold") == 1
    changes = {"label": 1 - col("label"), "age": col("age") + 9}
    modified_df = small_folds.rows.withColumns(
        {
            name: when(is_held_out, expr).otherwise(col(name))
            for name, expr in changes.items()
        }
    )
    models = small_folds.fit(1), replace(small_folds, rows=modified_df).fit(1)
    original_trees, modified_trees = (
        model.trees.toDebugString.splitlines()[1:] for model in models
    )
    assert original_trees == modified_trees and len(original_trees) > 20


def test_too_few_rows_to_split_give_constant_probability(folds):
    settings = ModelSettings(trees=2, min_leaf_rows=10**6, oversample=False)
    constant_model = fit_model(folds.rows, folds.layout, settings)
    assert constant_model.score(folds.rows).select("prob").distinct().count() == 1
    assert (
        metrics.get_feature_importances(constant_model)
        .agg(F.max("importance"))
        .first()[0]
        == 0
    )


@pytest.mark.parametrize("condition", ["false", "label = 1"])
def test_fitting_requires_both_labels(folds, condition):
    with pytest.raises(ModelError, match="both labels"):
        fit_model(folds.rows.filter(condition), folds.layout)


# Every whole percent, plus the adjacent float on either side.
EDGE_SCORES = [
    (float(prob), index % 2)
    for index, prob in enumerate(
        np.nextafter(percent / 100, toward)
        for percent in range(101)
        for toward in (0, percent / 100, 1)
    )
]


def test_cutoff_sweep_counts_scores_strictly_above_each_cutoff(spark):
    total = len(EDGE_SCORES)
    positives = sum(label for _, label in EDGE_SCORES)
    expected = []
    for cutoff in range(1, 100):
        selected_labels = [label for prob, label in EDGE_SCORES if prob > cutoff / 100]
        correct = sum((prob > cutoff / 100) == label for prob, label in EDGE_SCORES)
        rates = (
            sum(selected_labels) / len(selected_labels),
            sum(selected_labels) / positives,
            correct / total,
        )
        expected.append(
            (
                cutoff,
                cutoff == 41,
                total,
                positives,
                len(selected_labels),
                sum(selected_labels),
                *rates,
            )
        )
    scored_df = create_small_dataframe(spark, EDGE_SCORES, "prob double, label int")
    assert to_multiset(metrics.sweep_cutoffs(scored_df)) == to_multiset(expected)


def test_calibration_includes_empty_bins(spark):
    scored_df = create_small_dataframe(
        spark, [(0.0, 0), (0.95, 0), (1.0, 1)], "prob double, label int"
    )
    assert to_multiset(metrics.compute_calibration(scored_df)) == to_multiset(
        [
            (0, 1, 0, 0.0, 0.0),
            (9, 2, 1, 0.975, 0.5),
            *[(n, 0, 0, None, None) for n in range(1, 9)],
        ]
    )
    single_class_df = scored_df.filter("label = 0")
    assert (
        metrics.area_under_roc(
            single_class_df, metrics.measure_quality(single_class_df)
        )
        is None
    )


def test_duplicate_rows_are_merged_into_weighted_rows(small_folds):
    duplicated_df = small_folds.rows.union(small_folds.rows)
    layout = small_folds.layout
    args = (
        duplicated_df,
        LabelCounts.of(duplicated_df),
        layout,
        replace(SMALL_MODEL, oversample=False),
    )
    expected = Counter(
        (row.label, *[row.features.get(slot, 0.0) for slot in range(layout.width)])
        for row in balance_classes(*args).collect()
    )
    vector = layout.vector(map_entries("features"))
    merged = (
        balance_classes(*args, merge_real=True)
        .select("label", vector, "weight")
        .collect()
    )
    assert to_multiset(
        ((label, *x), weight) for label, x, weight in merged
    ) == to_multiset(expected.items())


def test_fold_evaluation_deduplicates_rows_before_scoring(folds, model, monkeypatch):
    scored_counts = []
    original_score = ReceptivenessModel.score
    monkeypatch.setattr(
        ReceptivenessModel,
        "score",
        lambda *args: scored_counts.append(args[1].count()) or original_score(*args),
    )
    baseline = folds.assess(4, model)
    with_duplicates = replace(folds, rows=folds.rows.union(folds.rows)).assess(4, model)
    assert with_duplicates == pytest.approx(
        (2 * baseline.train_rows, 2 * baseline.valid_rows, *baseline[2:])
    )
    assert scored_counts[:2] == scored_counts[2:]


def test_scoring_vectors_match_training_vectors_without_building_maps(folds, model):
    layout = model.layout
    columns = ("age", "threshold", "district_no", "edu", "eco")
    columns_with_nulls = {
        name: when(xxhash64("id", lit(name)) % 4 != 0, col(name)) for name in columns
    }
    vectorised_df = model.vectorise(folds.rows.withColumns(columns_with_nulls))
    assert "lambdafunction" not in get_initial_plan(vectorised_df)
    pairs = vectorised_df.select(
        "features", layout.vector(map_entries(layout.features()))
    ).collect()
    assert all(
        scoring_vector == training_vector for scoring_vector, training_vector in pairs
    )
