"""Test that streaming jobs match batch results across restarts and micro-batch replays."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from screenreach.errors import SetupError
from screenreach.plans import intake
from screenreach.plans.sql import build_sql_statement
from screenreach.settings import Rules
from screenreach.sources.keyed_table import KeyedTable
from screenreach.sources.tables import read_table, read_tables
from screenreach.streaming import (
    CallCleaning,
    CallYears,
    DoNotCall,
    PersonProfiles,
    UploadIntake,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_initial_plan,
    create_raw_df,
    run_reference_sql,
)


class StreamFeeder:
    """Appends rows to a streaming job's input directory and runs the job after each append."""

    def __init__(self, folder: Path):
        self.inbox = str(folder / "inbox")
        self.output = str(folder / "output")

    def deliver(self, df, build_writer) -> None:
        df.write.parquet(self.inbox, mode="append")
        stream = df.sparkSession.readStream.schema(df.schema).parquet(self.inbox)
        assert (
            build_writer(stream)
            .trigger(availableNow=True)
            .start()
            .awaitTermination(300)
        )

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash just after a batch is written."""
        commits_dir = Path(self.output, "_progress", "commits")
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)

    def deliver_all(self, df, build_writer) -> None:
        split_key = df[0] % 3
        self.deliver(df.filter(split_key == 0), build_writer)
        self.deliver(df.filter(split_key == 2), build_writer)
        self.forget_last_commit()
        self.deliver(df.filter(split_key == 1), build_writer)


@pytest.fixture
def feed(tmp_path) -> StreamFeeder:
    return StreamFeeder(tmp_path)


def test_uploads_are_loaded_or_quarantined_exactly_once(spark, sample_dir, feed):
    uploads = read_table(spark, sample_dir, "uploads")
    job = UploadIntake(spark, feed.output)
    feed.deliver_all(uploads, job.writer)

    assert to_multiset(job.loaded("calls")) == to_multiset(
        intake.read_call_files(spark, sample_dir)
    )
    assert to_multiset(job.loaded("invitees")) == to_multiset(
        intake.read_invitee_files(spark, sample_dir)
    )
    validated = uploads.join(intake.validate_uploads(spark, sample_dir), "upload_id")
    assert to_multiset(job.quarantined()) == to_multiset(
        validated.filter("status != 'ok'").select(*uploads.columns, "status")
    )
    file_counts, record_counts = Counter(), Counter()
    for upload in validated.collect():
        key = (
            "(unknown)" if upload.status == "unknown_kind" else upload.kind
        ), upload.status
        file_counts[key] += 1
        record_counts[key] += upload.record_count or 0
    assert to_multiset(job.summary()) == to_multiset(
        (*key, file_counts[key], record_counts[key]) for key in file_counts
    )


def test_calls_are_cleaned_or_quarantined_exactly_once(spark, messy_dir, feed):
    calls, exams = read_tables(spark, messy_dir, "calls", "exams")
    job = CallCleaning(spark, feed.output)
    feed.deliver_all(calls, lambda stream: job.writer(stream, exams))
    assert_matches_sql(job.ledger(), build_sql_statement("screened_calls"), messy_dir)


def test_call_years_count_each_call_exactly_once(spark, messy_dir, feed):
    calls, exams = read_tables(spark, messy_dir, "calls", "exams")
    job = CallYears(spark, feed.output)
    feed.deliver_all(calls, lambda stream: job.writer(stream, exams))
    assert_matches_sql(
        job.table.read(), build_sql_statement("prepare_call_years"), messy_dir
    )


def test_small_batch_uses_broadcast_join_for_home_lookup(
    spark, worked_dir, feed, monkeypatch
):
    upserted_dfs = []
    original_upsert = KeyedTable.upsert
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda *args: upserted_dfs.append(args[2]) or original_upsert(*args),
    )
    calls, exams = read_tables(spark, worked_dir, "calls", "exams")
    job = CallYears(spark, feed.output)
    feed.deliver(calls.filter("id = 'F'"), lambda stream: job.writer(stream, exams))
    assert not upserted_dfs[-1].inputFiles()
    calls_without_area = calls.filter("id = 'F'").withColumn("area", lit("NA"))
    feed.deliver(calls_without_area, lambda stream: job.writer(stream, exams))
    assert re.search("BroadcastHashJoin.*LeftSemi", get_initial_plan(upserted_dfs[-1]))
    lookup_files = list(Path(feed.output, "lookups").rglob("*.parquet"))
    assert len(upserted_dfs[-1].inputFiles()) == 1 < len(lookup_files)


def test_restart_rejects_changed_exams_or_rules(spark, worked_dir, feed):
    calls, exams = read_tables(spark, worked_dir, "calls", "exams")
    stream = spark.readStream.schema(calls.schema).parquet(worked_dir)
    DoNotCall(spark, feed.output).writer(stream, exams)
    DoNotCall(spark, feed.output).writer(stream, exams.repartition(2))
    with pytest.raises(SetupError, match="other exams"):
        DoNotCall(spark, feed.output).writer(stream, exams.filter("id != 'F'"))
    with pytest.raises(SetupError, match="other settings"):
        DoNotCall(spark, feed.output, Rules(lookback_years=3)).writer(stream, exams)


def test_do_not_call_list_matches_recent_call_states(spark, messy_dir, feed):
    calls, exams = read_tables(spark, messy_dir, "calls", "exams")
    job = DoNotCall(spark, feed.output)
    feed.deliver_all(calls, lambda stream: job.writer(stream, exams))
    assert to_multiset(job.table.read()) == to_multiset(
        (row["id"], row["state"], "refused" if row["state"] == 5 else "unreachable")
        for row in run_reference_sql("recent_call_state", messy_dir)
        if row["state"] in (1, 5, 10, 12)
    )


def test_do_not_call_list_adds_updates_and_removes_people(spark, feed):
    exams = create_raw_df(spark, "exams", [("A", "50", "臺南市東區", "1120101", "0")])
    job = DoNotCall(spark, feed.output)

    def process_batch(*calls: tuple) -> dict[str, int]:
        records = [
            (person, "東區", item, year, state) for person, item, year, state in calls
        ]
        feed.deliver(
            create_raw_df(spark, "calls", records),
            lambda stream: job.writer(stream, exams),
        )
        return dict(job.table.read().select("id", "state").collect())

    # All three years of calls are in the lookback window, so B's older state 7 overrides a refusal.
    initial_calls = [
        ("A", "3", "107", "5"),
        ("B", "3", "108", "7"),
        ("B", "3", "109", "5"),
    ]
    assert process_batch(
        *initial_calls, ("C", "3", "109", "5"), ("D", "3", "109", "1")
    ) == {"A": 5, "C": 5, "D": 1}
    # An invalid call with no ID still extends the log's year range, moving the window start to 109.
    assert process_batch((None, "1", "110", "x")) == {"B": 5, "C": 5, "D": 1}
    feed.forget_last_commit()
    assert process_batch(("C", "3", "110", "7"), ("D", "3", "111", "12")) == {
        "B": 5,
        "D": 12,
    }


def test_profiles_count_each_exam_exactly_once(spark, messy_dir, feed):
    exams, socio = read_tables(spark, messy_dir, "exams", "socio")
    job = PersonProfiles(spark, feed.output)
    feed.deliver_all(exams, lambda stream: job.writer(stream, socio))
    assert_matches_sql(
        job.table.read().drop("is_regular"),
        build_sql_statement("person_profile"),
        messy_dir,
    )
    for row in job.table.read().collect():
        expected = (
            row.first_year is not None
            and row.exam_count >= (112 - row.first_year - 1) // 2
        )
        assert row.is_regular == expected


def test_regular_status_is_recomputed_when_latest_exam_year_advances(spark, feed):
    job = PersonProfiles(spark, feed.output)
    socio = create_raw_df(spark, "socio", [])

    def process_batch(*exams: tuple) -> dict[str, bool]:
        records = [(person, "50", "臺南市東區", date, "0") for person, date in exams]
        feed.deliver(
            create_raw_df(spark, "exams", records),
            lambda stream: job.writer(stream, socio),
        )
        return dict(job.table.read().select("id", "is_regular").collect())

    assert process_batch(("A", "1050101"), ("B", "1090101"), ("C", None)) == {
        "A": True,
        "B": True,
        "C": False,
    }
    assert process_batch((None, "1100101")) == {"A": False, "B": True, "C": False}


@pytest.mark.parametrize("kind", [CallYears, DoNotCall])
def test_stream_is_stateless_and_writes_one_file_per_bucket(
    spark, messy_dir, feed, kind
):
    calls, exams = read_tables(spark, messy_dir, "calls", "exams")
    feed.deliver(calls, lambda stream: kind(spark, feed.output).writer(stream, exams))
    assert not Path(feed.output, "_progress", "state").exists()
    file_counts = Counter(file.parent for file in Path(feed.output).rglob("*.parquet"))
    assert set(file_counts.values()) == {1}
