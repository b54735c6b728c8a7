"""Compare each job that has an exact result with its reference SQL on sample, messy and empty data."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from screenreach.plans import (
    triage,
    what_if,
)
from screenreach.plans.sql import build_sql_statement
from tests.examples import generate_messy_records
from tests.support import (
    assert_matches_sql,
    to_multiset,
    run_reference_sql,
    write_tables,
)

DATASET_FIXTURES = ["sample_dir", "messy_dir", "empty_dir"]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Compare a job with its SQL on all datasets concurrently, as one run leaves cores idle."""
    data_dirs = {name: request.getfixturevalue(name) for name in DATASET_FIXTURES}

    def compare(job, dataset: str) -> None:
        assert_matches_sql(
            job(spark, data_dirs[dataset]),
            build_sql_statement(job.__name__),
            data_dirs[dataset],
        )

    with ThreadPoolExecutor() as pool:
        yield cache(
            lambda job: {
                name: pool.submit(compare, job, name) for name in DATASET_FIXTURES
            }
        )


@pytest.mark.parametrize("records", ["sample_dir", "messy_dir"])
def test_route_changes_compares_previous_and_current_triage(spark, request, records):
    data_dir = request.getfixturevalue(records)
    cutoff_filter = "load_date IS NULL OR load_date < DATE '2023-01-01'"
    previous_rows = run_reference_sql(
        "triage_invitees", data_dir, exams=cutoff_filter, calls=cutoff_filter
    )
    old_reasons = {row["row_seq"]: row["reason"] for row in previous_rows}
    reason_groups = [{"first_time", "scored"}, {"regular", "refused"}]
    reason_groups += [{"no_history", "no_address", "unseen_district"}]
    expected = [
        (
            row["row_seq"],
            row["id"],
            old,
            new,
            not any({old, new} <= group for group in reason_groups),
        )
        for row in run_reference_sql("triage_invitees", data_dir)
        if (old := old_reasons[row["row_seq"]]) != (new := row["reason"])
    ]
    assert expected
    assert to_multiset(what_if.route_changes(spark, data_dir)) == to_multiset(expected)


def test_rule_backtest_matches_triage_of_historical_records(spark, messy_dir, tmp_path):
    exams = [
        row
        for row in run_reference_sql("typed_exams", messy_dir)
        if row["exam_year"] is not None
    ]
    cutoff_year = max(row["exam_year"] for row in exams) - 2
    past_exams = [row for row in exams if row["exam_year"] <= cutoff_year]
    attended_ids = {row["id"] for row in exams if row["exam_year"] > cutoff_year}

    records = generate_messy_records()
    usable_years = {str(year) for year in range(100, cutoff_year + 1)}
    snapshot_dir = write_tables(
        tmp_path,
        exams=[
            records["exams"][seq - 1]
            for seq in sorted(row["row_seq"] for row in past_exams)
        ],
        calls=[
            call
            for call in records["calls"]
            if (call[3] or "").split("/")[0] in usable_years
        ],
        invitees=[
            (person_id,) for person_id in {row["id"] for row in past_exams} - {None}
        ],
    )
    triage_rows = run_reference_sql("triage_invitees", snapshot_dir)
    invitee_counts = Counter(row["reason"] for row in triage_rows)
    attended_counts = Counter(
        row["reason"] for row in triage_rows if row["id"] in attended_ids
    )
    expected = [
        (
            reason,
            cutoff_year,
            count,
            attended_counts[reason],
            attended_counts[reason] / count,
        )
        for reason, count in invitee_counts.items()
    ]
    assert len(expected) == 6
    assert to_multiset(what_if.rule_backtest(spark, messy_dir)) == to_multiset(expected)


def test_rule_backtest_is_empty_without_dated_exams(spark, empty_dir):
    assert what_if.rule_backtest(spark, empty_dir).count() == 0
