"""Test reports against hand-computed results. All records are synthetic."""

import pytest

from screenreach.plans import (
    attendance,
    effort,
    intake,
    list_checks,
    quality,
    triage,
)
from tests.examples import EXAMPLE_RECORDS
from tests.support import to_multiset, write_tables

EAST = "臺南市東區"


def make_exam_records(*visits: tuple[str, str]) -> list[tuple]:
    return [(person_id, "50", EAST, date, "0") for person_id, date in visits]


def make_call_records(*calls: tuple[str, int, int]) -> list[tuple]:
    return [
        (person_id, "東區", "3", str(year), str(state))
        for person_id, year, state in calls
    ]


def test_call_attempt_yield_has_one_row_per_year_and_attempt(spark, tmp_path):
    # A accepts on the third call, so the fourth is not counted. B is abandoned after the fifth.
    calls = make_call_records(
        *[("A", 110, state) for state in (4, 6, 2, 4)], *[("B", 110, 7)] * 5
    )
    calls += make_call_records(("C", 110, 3), ("A", 111, 4))
    report_df = effort.call_attempt_yield(spark, write_tables(tmp_path, calls=calls))
    assert sorted(report_df.collect()) == [
        (110, 1, 1, 0, 3, 1 / 3),
        (110, 2, 0, 0, 2, 0.0),
        (110, 3, 1, 0, 2, 0.5),
        (110, 4, 0, 0, 1, 0.0),
        (110, 5, 0, 1, 1, 0.0),
        (111, 1, 0, 1, 1, 0.0),
    ]


def test_avoidable_calls_use_only_history_before_call_year(spark, tmp_path):
    exams = make_exam_records(("A", "1000101"), ("B", "1100101"))
    calls = make_call_records(
        ("A", 110, 5), ("A", 111, 2), ("B", 110, 4), *[("B", 111, 4)] * 3
    )
    report_df = effort.avoidable_calls(
        spark, write_tables(tmp_path, exams=exams, calls=calls)
    )
    assert sorted(report_df.collect()) == [
        (110, "no_history", 1, 0, 1, 0.5),
        (110, "open", 1, 0, 1, 0.5),
        (111, "refused", 1, 1, 1, 0.25),
        (111, "regular", 1, 0, 3, 0.75),
    ]


def test_implausible_year_does_not_create_cohort(spark, tmp_path):
    visits = [("A", "1000101"), ("A", "1020101"), ("A", "0000000"), ("A", "1.10E+06")]
    exams = make_exam_records(
        *visits, ("B", "1000101"), ("B", "1000601"), ("C", "9990101")
    )
    assert to_multiset(
        attendance.cohort_retention(spark, write_tables(tmp_path, exams=exams))
    ) == to_multiset(
        [
            (100, 0, 2, 1, 2, 1.0, "plausible"),
            (100, 2, 1, 1, 2, 0.5, "plausible"),
            (None, None, 2, 0, 2, 1.0, "implausible year"),
        ]
    )


def test_delivery_delays_are_measured_from_event_year(spark, tmp_path):
    # The rows' load years are 2022, null, 2023, 2024 and 2021. ROC year 111 is 2022.
    dates = ["1110101", "1110101", "1110101", "0000000", "none"]
    exams = make_exam_records(*[("A", date) for date in dates])
    assert to_multiset(
        quality.delivery_delays(spark, write_tables(tmp_path, exams=exams))
    ) == to_multiset(
        [
            ("exams", 111, 0, 1, 0.5, "plausible"),
            ("exams", 111, 1, 1, 1.0, "plausible"),
            ("exams", None, None, 1, 1.0, "implausible year"),
        ]
    )


def test_resent_uploads_require_same_kind_and_content(spark, tmp_path):
    uploads = [("socio", "x"), ("calls", "x"), ("socio", "x\n"), ("socio", "x")]
    uploads += [("socio", "")] * 2
    resent_df = intake.resent_uploads(spark, write_tables(tmp_path, uploads=uploads))
    assert resent_df.collect() == [(4, "socio", 1)]


@pytest.fixture(scope="module")
def faulty_list_dir(tmp_path_factory) -> str:
    """Write the example records with a faulty invitee list and a finding for regular attendee K."""
    invitees = [
        ("A", "V"),
        ("D", "V"),
        ("D", None),
        ("g ", None),
        *[(person_id,) for person_id in "FHIJK"],
    ]
    exams = [*EXAMPLE_RECORDS["exams"], ("K", "48", EAST, "1100701", "2")]
    overrides = {"invitees": invitees, "exams": exams}
    return write_tables(
        tmp_path_factory.mktemp("faulty"), **EXAMPLE_RECORDS | overrides
    )


@pytest.mark.parametrize(
    ("check", "people"),
    [
        (list_checks.doubtful_first_timers, ["D"]),
        (list_checks.repeated_invitations, ["D"]),
        (list_checks.mistyped_invitee_ids, ["g "]),
        (list_checks.overdue_uninvited, ["G", "L"]),
        (list_checks.findings_without_call, ["K"]),
    ],
)
def test_list_checks_flag_expected_people(spark, faulty_list_dir, check, people):
    assert sorted(row.id for row in check(spark, faulty_list_dir).collect()) == people


def test_duplicate_exam_can_misclassify_person_as_regular(spark, tmp_path):
    exams = make_exam_records(("A", "1070101"), ("A", "107/01/01"), ("B", "1120101"))
    report_df = quality.repeated_exam_impact(spark, write_tables(tmp_path, exams=exams))
    assert report_df.collect() == [("A", 2, 1, 2, True)]
