"""Test the cleaning, training and routing rules against hand-computed results."""

import pytest

from screenreach.errors import InputError
from screenreach.operators.calls import CALL_YEAR_COLUMNS, build_person_years
from screenreach.operators.exams import get_home_districts, build_person_profiles
from screenreach.operators.horizon import Horizon
from screenreach.plans import preparation, training, triage
from screenreach.settings import Rules
from tests.examples import EXAMPLE_RECORDS, EXAMPLE_REASONS
from tests.support import to_multiset, create_raw_df, write_tables


def test_triage_assigns_expected_reasons(spark, worked_dir):
    triage_by_id = {
        row.id: row for row in triage.triage_invitees(spark, worked_dir).collect()
    }
    assert {
        person_id: row.reason for person_id, row in triage_by_id.items()
    } == EXAMPLE_REASONS
    assert [triage_by_id[person_id].threshold for person_id in "ACDGKL"] == [
        None,
        3,
        1,
        5,
        1,
        2,
    ]
    # F's refusal overrides a later state 2, G's unreachable state predates the lookback window,
    # and J's state 7 masks a refusal.
    assert [triage_by_id[person_id].recent_state for person_id in "EFGJL"] == [
        10,
        5,
        None,
        7,
        -1,
    ]


def test_longer_lookback_includes_older_calls(spark, worked_dir):
    triage_df = triage.triage_invitees(spark, worked_dir, Rules(lookback_years=8))
    assert dict(triage_df.select("id", "reason").collect()) == EXAMPLE_REASONS | {
        "G": "unreachable"
    }


def test_training_excludes_rows_matched_by_rules(spark, worked_dir):
    profile_df = training.training_profile(spark, worked_dir)
    assert sorted(
        profile_df.select("id", "call_year", "threshold", "outcome").collect()
    ) == [
        ("D", 107, -1, "regular"),
        ("E", 111, 3, "unreachable"),
        ("F", 110, 2, "refused"),
        ("F", 112, 3, "kept"),
        ("G", 105, 2, "unreachable"),
        ("I", 110, 4, "kept"),
        ("J", 111, 4, "kept"),
        ("J", 112, 4, "first_invite"),
        ("L", 112, 2, "unlabelled"),
    ]


def test_training_set_and_vocabulary_are_saved_and_overwritten(
    spark, worked_dir, messy_dir, tmp_path
):
    training.training_set(spark, messy_dir, str(tmp_path))
    training.training_set(spark, worked_dir, str(tmp_path))
    assert sorted(spark.read.parquet(f"{tmp_path}/training_set").collect()) == [
        ("F", 112, 58, 1, 0, "北區", -1, -1, 3, 1),
        ("I", 110, 49, 2, 1, "東區", 3, 1, 4, 1),
        ("J", 111, 51, 1, -1, "北區", None, -1, 4, 0),
    ]
    vocabulary_df = spark.read.parquet(f"{tmp_path}/district_vocabulary")
    assert sorted(vocabulary_df.collect()) == [("北區", 0), ("東區", 1)]


def test_quarantine_stores_full_rejected_call_records(spark, worked_dir, tmp_path):
    preparation.rejected_calls(spark, worked_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert "memo" in quarantine_df.columns
    assert dict(quarantine_df.select("row_seq", "reject_reason").collect()) == {
        1: "no_area",
        12: "bad_state",
        13: "other_item",
        14: "bad_year",
        15: "bad_year",
    }


def test_profile_uses_latest_exam_even_with_null_fields(spark):
    exams_df = create_raw_df(
        spark,
        "exams",
        [
            ("A", "60", "臺南市北區", "110/03/15", "2"),
            ("A", "50", "臺南市東區", "1100315", "1"),
            ("A", "55", None, "110-03-15", None),
            ("A", "x", "臺南市南區", None, "3"),
        ],
    )
    socio_df = create_raw_df(spark, "socio", [("A", "7", "3"), ("A", "2", None)])
    profile = build_person_profiles(exams_df, socio_df).first()
    assert (profile.age, profile.exam_count, profile.first_year) == (60, 4, 110)
    assert (profile.district, profile.latest_result, profile.home) == (None, -1, "東區")
    assert (profile.edu, profile.eco) == (2, -1)


def test_calls_without_area_require_home_district(spark):
    exams_df = create_raw_df(
        spark, "exams", [("housed", "50", "臺南市東區", "1050101", "0")]
    )
    calls = [
        (person_id, *call)
        for person_id in ("housed", "unknown")
        for call in [
            ("北區", "3", "110", "2"),
            (None, "4", "110", "10"),
            ("NA", "3", "111", "5"),
        ]
    ]
    call_years_df = build_person_years(
        create_raw_df(spark, "calls", calls), get_home_districts(exams_df)
    )
    assert sorted(call_years_df.select(*CALL_YEAR_COLUMNS).collect()) == [
        ("housed", 110, 10, 4, "東區", 2),
        ("housed", 111, 5, 3, "東區", 1),
        ("unknown", 110, 2, 3, "北區", 1),
    ]


def test_all_calls_are_recent_when_log_is_short(spark, tmp_path):
    calls = [("G", "東區", "3", "105", "12"), ("L", "東區", "3", "107", "5")]
    data_dir = write_tables(tmp_path, **EXAMPLE_RECORDS | {"calls": calls})
    assert preparation.record_horizon(spark, data_dir).first() == (
        112,
        105,
        107,
        3,
        None,
    )
    reasons = dict(
        triage.triage_invitees(spark, data_dir).select("id", "reason").collect()
    )
    assert (reasons["G"], reasons["L"]) == ("unreachable", "refused")


def test_duplicate_id_rows_are_triaged_by_their_own_first_flag(spark, tmp_path):
    invitees = [("D", "V"), ("D", None), ("D", None), ("NA", None), (None, "V")]
    exams = [*EXAMPLE_RECORDS["exams"], ("NA", "50", "臺南市東區", "1120105", "0")]
    data_dir = write_tables(
        tmp_path, **EXAMPLE_RECORDS | {"invitees": invitees, "exams": exams}
    )
    assert to_multiset(
        triage.triage_invitees(spark, data_dir).select("row_seq", "id", "reason")
    ) == to_multiset(
        [
            (1, "D", "first_time"),
            (2, "D", "regular"),
            (3, "D", "regular"),
            (4, None, "no_history"),
            (5, None, "first_time"),
        ]
    )


def test_horizons_merge_and_look_back_from_latest_exam():
    assert Horizon(112, 105, 107).recent_from(4) is None
    assert Horizon(None, 105, 112).recent_from(4) is None
    assert (
        Horizon(112, 105, 107).including(Horizon(None, 106, 108)).recent_from(4) == 109
    )


def test_input_errors_name_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(InputError, match="socio input is absent"):
        preparation.latest_socio(spark, str(tmp_path))
    create_raw_df(spark, "socio", []).drop("eco").write.parquet(
        f"{tmp_path}/socio.parquet"
    )
    with pytest.raises(InputError, match="lacks required columns: eco"):
        preparation.latest_socio(spark, str(tmp_path))
