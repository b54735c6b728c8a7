"""Test the approximate reports against exact results."""

from collections import Counter, defaultdict

import pytest

from screenreach.plans import attendance, calling, quality
from tests.examples import MISSING_VALUES
from tests.support import to_multiset, connect_duckdb, run_reference_sql


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_people_called_is_within_tolerance(spark, data_dir):
    ids_by_area_year = defaultdict(list)
    for call in run_reference_sql("clean_calls", data_dir):
        if call["id"] is not None:
            ids_by_area_year[call["area"], call["call_year"]].append(call["id"])
    rows = calling.approx_people_called(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(ids)) for key, ids in ids_by_area_year.items()
    )
    for row in rows:
        ids_to_date = [
            ids
            for (area, year), ids in ids_by_area_year.items()
            if area == row.area and year <= row.call_year
        ]
        assert row.people == pytest.approx(
            len(set(ids_by_area_year[row[:2]])), rel=0.05, abs=2
        )
        assert row.people_to_date == pytest.approx(
            len(set().union(*ids_to_date)), rel=0.05, abs=2
        )


def test_approx_age_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    ages = defaultdict(list)
    for exam in run_reference_sql("typed_exams", data_dir):
        if exam["district"] and exam["exam_year"] is not None and exam["age"] >= 0:
            ages[exam["district"], exam["exam_year"]].append(exam["age"])
    rows = attendance.approx_age_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(group)) for key, group in ages.items()
    )
    for row in rows:
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            ranks = [
                rank
                for rank, age in enumerate(sorted(ages[row[:2]]), 1)
                if age == estimate
            ]
            rank_error = min(abs(rank - quantile * row.exam_count) for rank in ranks)
            assert rank_error <= 0.01 * row.exam_count + 1


def test_approx_overused_ids_match_exact_counts(spark, data_dir):
    expected = []
    for table in ("exams", "socio", "calls", "invitees"):
        ids = connect_duckdb(data_dir).sql(f"SELECT id FROM {table}").fetchall()
        counts = Counter(person for (person,) in ids if person not in MISSING_VALUES)
        total = counts.total()
        expected += [
            (table, person, n, total)
            for person, n in counts.items()
            if n * 1000 >= total
        ]
    assert to_multiset(quality.approx_overused_ids(spark, data_dir)) == to_multiset(
        expected
    )
