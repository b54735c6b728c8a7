"""Test neighbour search and oversampling against a brute-force search over dense vectors."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from screenreach.model.features import FeatureLayout
from screenreach.model.folds import ROW_KEY
from screenreach.model.neighbours import explode_neighbour_pairs, with_neighbours
from screenreach.model.oversampling import LabelCounts, balance_classes
from screenreach.model.sorted_search import with_near_neighbours
from screenreach.operators import joins
from screenreach.plans import training
from screenreach.session import materialise
from screenreach.sources.tables import create_small_dataframe
from tests.support import to_multiset, configured, run_reference_sql

SCHEMA = (
    "id string, call_year int, age int, exam_count bigint, latest_result int, district string, "
    "edu int, eco int, threshold int, label int"
)
NUMERIC_FEATURES = ("age", "exam_count", "latest_result", "threshold")
ONE_HOT_PREFIXES = {"district": "a_", "edu": "e_", "eco": "eco_"}


def build_feature_dict(row: dict) -> dict[str, float]:
    indicators = [
        f"{prefix}{row[name]}"
        for name, prefix in ONE_HOT_PREFIXES.items()
        if row[name] is not None
    ]
    return {name: float(row[name]) for name in NUMERIC_FEATURES} | dict.fromkeys(
        indicators, 1.0
    )


class BruteForce:
    def __init__(self, rows: list[dict]):
        features = [build_feature_dict(row) for row in rows]
        names = sorted({name for row in features for name in row})
        self.index = {(row["id"], row["call_year"]): i for i, row in enumerate(rows)}
        self.vectors = np.array(
            [[row.get(name, 0.0) for name in names] for row in features]
        )

    def distance(self, key: tuple, other_key: tuple) -> float:
        return np.linalg.norm(
            self.vectors[self.index[key]] - self.vectors[self.index[other_key]]
        )

    def nearest(self, key: tuple) -> list[float]:
        distances = np.linalg.norm(self.vectors - self.vectors[self.index[key]], axis=1)
        return np.sort(np.delete(distances, self.index[key]))[:5].tolist()


def validate_and_get_distances(
    pairs_df, reference: BruteForce
) -> dict[tuple, list[float]]:
    """Assert that each neighbour list is complete, sorted and valid, and return distances by key."""
    pairs_by_key = defaultdict(list)
    for pair in sorted(pairs_df.collect(), key=lambda pair: pair.neighbour_no):
        pairs_by_key[pair.id, pair.call_year].append(pair)
    assert set(pairs_by_key) <= set(reference.index)
    distances = {}
    for key in reference.index:
        neighbour_keys = [
            (pair.neighbour_id, pair.neighbour_year) for pair in pairs_by_key[key]
        ]
        distances[key] = [pair.distance for pair in pairs_by_key[key]]
        assert [pair.neighbour_no for pair in pairs_by_key[key]] == list(
            range(1, min(6, len(reference.index)))
        )
        assert len({key, *neighbour_keys}) == len(neighbour_keys) + 1
        assert distances[key] == sorted(distances[key])
        assert distances[key] == pytest.approx(
            [
                reference.distance(key, neighbour_key)
                for neighbour_key in neighbour_keys
            ],
            rel=1e-12,
        )
    return distances


def assert_exact_neighbours(pairs_df, rows: list[dict]) -> None:
    reference = BruteForce(rows)
    for key, distances in validate_and_get_distances(pairs_df, reference).items():
        assert distances == pytest.approx(reference.nearest(key), rel=1e-12)


def compute_recall(pairs_df, rows: list[dict]) -> float:
    reference = BruteForce(rows)
    distances = validate_and_get_distances(pairs_df, reference)
    limits = {key: reference.nearest(key)[-1] + 1e-9 for key in distances}
    return np.mean(
        [distance <= limits[key] for key in distances for distance in distances[key]]
    )


def generate_random_rows(
    count: int, spread: int, seed: int = 0, label: int = 1
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            f"P{seed}-{i // 2}",
            110 + i % 2,
            rng.randint(-spread, spread),
            rng.randint(1, spread + 1),
            rng.randint(-1, spread // 2),
            rng.choice(["東區", "北區", "南區", None]),
            rng.choice([-1, 1, 2, None]),
            rng.choice([0, 1, None]),
            rng.randint(2, spread + 2),
            label,
        )
        for i in range(count)
    ]


def generate_duplicate_rows(count: int) -> list[tuple]:
    return [(f"C{i}", 110, 1, 1, 0, "東區", 1, 1, 2, 1) for i in range(count)]


OUTLIERS = [
    ("O1", 110, 2**31 - 1, 1, 0, "東區", 1, 1, 2, 1),
    ("O2", 110, -(2**31), 1, 2**31 - 1, None, None, None, 2, 1),
    ("O3", 11103, 999, 5000, 0, "北區", 2, 0, 5500, 1),
]

DATASET_CASES = {
    "no rows": [],
    "one row": generate_random_rows(1, 5),
    "fewer than six rows": generate_random_rows(4, 50),
    "only copies": generate_duplicate_rows(9),
    "a crowd, a third of it copies, and outliers": generate_random_rows(600, 3)
    + generate_duplicate_rows(300)
    + OUTLIERS,
    "scattered at several scales": [
        row
        for seed, spread in enumerate([6, 40, 10**6])
        for row in generate_random_rows(150, spread, seed)
    ],
}


def table(spark, rows: list[tuple]):
    return materialise(create_small_dataframe(spark, rows, SCHEMA))


def as_dicts(rows) -> list[dict]:
    return [row.asDict() for row in rows.collect()]


def get_expected_minority_rows(data_dir: str) -> list[dict]:
    rows = run_reference_sql("training_set", data_dir)
    minority_label = int(2 * sum(row["label"] for row in rows) <= len(rows))
    return [row for row in rows if row["label"] == minority_label]


@pytest.mark.parametrize("shape", DATASET_CASES)
def test_search_is_exact(spark, shape):
    df = table(spark, DATASET_CASES[shape])
    assert_exact_neighbours(
        explode_neighbour_pairs(with_neighbours(df, 5)), as_dicts(df)
    )


def test_search_is_exact_with_salting_and_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 4)
    df = table(
        spark, generate_random_rows(200, 2) + generate_duplicate_rows(100) + OUTLIERS
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_exact_neighbours(
            explode_neighbour_pairs(with_neighbours(df, 5)), as_dicts(df)
        )


def test_minority_neighbours_are_exact(spark, sample_dir):
    assert_exact_neighbours(
        training.minority_neighbours(spark, sample_dir),
        get_expected_minority_rows(sample_dir),
    )


@pytest.mark.parametrize("records", ["sample_dir", "messy_dir"])
def test_approximate_neighbours_have_high_recall(spark, request, records):
    data_dir = request.getfixturevalue(records)
    pairs_df = training.approx_minority_neighbours(spark, data_dir)
    assert compute_recall(pairs_df, get_expected_minority_rows(data_dir)) >= 0.9


@pytest.mark.parametrize("shape", DATASET_CASES)
def test_sorted_search_covers_all_rows(spark, shape):
    df = table(
        spark,
        DATASET_CASES[shape] + generate_duplicate_rows(1200)[300:] * ("crowd" in shape),
    )
    validate_and_get_distances(
        explode_neighbour_pairs(with_near_neighbours(df, 5)), BruteForce(as_dicts(df))
    )


def test_sorted_search_runs_under_half_the_jobs_of_exact_search(spark):
    df = table(spark, generate_random_rows(300, 3))
    sc = spark.sparkContext
    job_counts = []
    for search in (with_near_neighbours, with_neighbours):
        sc.setJobGroup(search.__name__, "counted")
        search(df, 5).collect()
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(search.__name__)))
    assert 2 * job_counts[0] < job_counts[1]


def test_synthetic_rows_interpolate_between_nearest_neighbours(
    spark, sample_dir, tmp_path
):
    report_rows = training.oversample_minority(
        spark, sample_dir, str(tmp_path)
    ).collect()
    feature_names = dict(
        spark.read.parquet(f"{tmp_path}/feature_order")
        .select("slot", "feature")
        .collect()
    )
    balanced_rows = spark.read.parquet(f"{tmp_path}/balanced_set").collect()
    originals = {
        (row["id"], row["call_year"]): row
        for row in run_reference_sql("training_set", sample_dir)
    }
    reference = BruteForce(get_expected_minority_rows(sample_dir))

    def decode_features(row) -> dict[str, float]:
        return {
            feature_names[slot]: value for slot, value in row.features.items() if value
        }

    def interpolate(row) -> dict[str, float]:
        start = build_feature_dict(originals[row.id, row.call_year])
        end = build_feature_dict(originals[row.neighbour_id, row.neighbour_year])
        return {
            name: start.get(name, 0) + row.gap * (end.get(name, 0) - start.get(name, 0))
            for name in start | end
        }

    def drop_zeros(values: dict[str, float]) -> dict[str, float]:
        return {name: value for name, value in values.items() if value}

    label_counts = Counter(row.label for row in balanced_rows)
    assert label_counts[0] == label_counts[1] and len(balanced_rows) == len(
        originals
    ) + len(report_rows)
    assert {
        (row.id, row.call_year): decode_features(row)
        for row in balanced_rows
        if not row.synthetic
    } == {key: drop_zeros(build_feature_dict(row)) for key, row in originals.items()}
    for row in balanced_rows:
        if row.synthetic:
            base = (row.id, row.call_year)
            neighbour = (row.neighbour_id, row.neighbour_year)
            assert base != neighbour
            assert (
                reference.distance(base, neighbour)
                <= reference.nearest(base)[-1] + 1e-9
            )
            assert decode_features(row) == pytest.approx(drop_zeros(interpolate(row)))
    for row in report_rows:
        values, district = (
            interpolate(row),
            originals[row.id, row.call_year]["district"],
        )
        assert [row[name] for name in NUMERIC_FEATURES] == pytest.approx(
            [values[name] for name in NUMERIC_FEATURES]
        )
        assert row.base_district_value == pytest.approx(
            district and values[f"a_{district}"]
        )

    gaps = np.sort([row.gap for row in report_rows])
    assert 0 <= gaps[0] and gaps[-1] < 1
    assert np.abs(gaps - np.linspace(0, 1, len(gaps))).max() < 0.05
    unused_share = 1 - len({(row.id, row.call_year) for row in report_rows}) / len(
        reference.index
    )
    assert unused_share == pytest.approx(
        np.exp(-len(report_rows) / len(reference.index)), abs=0.05
    )


def synthetic(rows):
    layout = FeatureLayout.from_training(rows)
    balanced_df = balance_classes(
        layout.locate(rows, ROW_KEY), LabelCounts.of(rows), layout
    )
    return balanced_df.filter("synthetic").select(
        *ROW_KEY, "neighbour_id", "neighbour_year", "gap", "label"
    )


def test_oversampling_is_independent_of_order_and_partitioning(spark):
    rows = generate_random_rows(30, 3, seed=1, label=0) + generate_random_rows(
        80, 3, seed=2, label=1
    )
    synthetic_rows = to_multiset(synthetic(table(spark, rows)))
    assert synthetic_rows.total() == 50 and {row[-1] for row in synthetic_rows} == {0}
    assert synthetic_rows == to_multiset(
        synthetic(table(spark, rows[::-1]).repartition(3))
    )


def test_single_minority_row_is_its_own_neighbour(spark):
    synthetic_rows = synthetic(
        table(spark, generate_duplicate_rows(1) + generate_random_rows(4, 3, label=0))
    ).collect()
    assert [(row.id, row.neighbour_id) for row in synthetic_rows] == [("C0", "C0")] * 3


@pytest.mark.parametrize(
    "rows",
    [
        generate_duplicate_rows(3),
        generate_duplicate_rows(3) + generate_random_rows(3, 3, label=0),
    ],
)
def test_single_class_or_balanced_data_is_not_oversampled(spark, rows):
    assert synthetic(table(spark, rows)).count() == 0
