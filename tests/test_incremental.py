"""Test incrementally updated tables against a full recomputation."""

import re
from functools import partial
from itertools import permutations

import pytest
from pyspark.sql.functions import assert_true, col, lit, raise_error, when

from screenreach.errors import InputError, SetupError
from screenreach.incremental import (
    RecordStore,
    merge_calls,
    merge_exams,
    merge_socio,
    store_homes,
    stored_profiles,
)
from screenreach.operators.calls import CALL_YEAR_COLUMNS, build_person_years
from screenreach.plans.sql import build_sql_statement
from screenreach.session import run_in_parallel
from screenreach.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from screenreach.sources.tables import (
    read_table,
    read_tables,
    create_small_dataframe,
    store_table,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_initial_plan,
    create_raw_df,
)

# Batches arrive out of order, and two are replayed.
BATCH_ORDER = (2, 0, 2, 1, 0)


def select_batch(df, batch_id: int):
    return df.filter(col("row_seq") % 3 == batch_id)


def test_incremental_socio_codes_match_full_recompute(spark, messy_dir, tmp_path):
    socio_df = read_table(spark, messy_dir, "socio")
    for batch_id in BATCH_ORDER:
        table = merge_socio(select_batch(socio_df, batch_id), batch_id, str(tmp_path))
    assert_matches_sql(
        table.read().select("id", "edu", "eco"),
        build_sql_statement("latest_socio"),
        messy_dir,
    )
    assert all(row.batch_no == row.row_seq % 3 for row in table.read().collect())


def test_incremental_person_years_match_full_recompute(spark, messy_dir, tmp_path):
    calls_df, exams_df = read_tables(spark, messy_dir, "calls", "exams")
    home_districts = store_homes(exams_df, str(tmp_path))
    for batch_id in BATCH_ORDER:
        table = merge_calls(
            select_batch(calls_df, batch_id), home_districts, batch_id, str(tmp_path)
        )
    person_years_df = table.read()
    assert_matches_sql(
        person_years_df.select(*CALL_YEAR_COLUMNS),
        build_sql_statement("prepare_call_years"),
        messy_dir,
    )
    hot_key_row = person_years_df.filter("id = 'X0' AND call_year = 110").first()
    assert (hot_key_row.first_batch, hot_key_row.last_batch) == (0, 2)


def test_incremental_profiles_match_full_recompute(spark, messy_dir, tmp_path):
    exams_df, socio_df = read_tables(spark, messy_dir, "exams", "socio")
    for batch_id in BATCH_ORDER:
        table = merge_exams(
            select_batch(exams_df, batch_id),
            select_batch(socio_df, batch_id),
            batch_id,
            str(tmp_path),
        )
    assert_matches_sql(
        stored_profiles(table).drop("last_batch"),
        build_sql_statement("person_profile"),
        messy_dir,
    )


def test_early_socio_codes_are_retained_and_late_exam_does_not_overwrite_latest(
    spark, tmp_path
):
    def merge_batch(batch_id: int, exams: list, socio: list) -> list:
        batch_dfs = create_raw_df(spark, "exams", exams, first=batch_id), create_raw_df(
            spark, "socio", socio
        )
        return stored_profiles(
            merge_exams(*batch_dfs, batch_id, str(tmp_path))
        ).collect()

    assert merge_batch(1, [], [("A", "6", "2")]) == []
    assert merge_batch(2, [("A", "55", "臺南市東區", "1100101", "1")], []) == [
        ("A", 55, 1, 1, "東區", 6, 2, 110, 2)
    ]
    assert merge_batch(3, [("A", "45", "臺南市北區", "1000101", "0")], []) == [
        ("A", 55, 2, 1, "東區", 6, 2, 100, 3)
    ]


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ("key",), max_updates=2), {}
    with pytest.raises(InputError):
        table.read()
    updates = [
        {"a": 1, "b": 1},
        {"a": None},
        {"a": 3, "c": 3},
        {"b": None, "z": None},
        {},
        {"c": 6},
    ]
    for batch_id, update in enumerate(updates):
        rows = [(key, value, value is None) for key, value in update.items()]
        changes_df = create_small_dataframe(
            spark, rows, f"key string, value int, {TOMBSTONE_COLUMN} boolean"
        )
        table.upsert(batch_id, changes_df, {"seen": batch_id})
        expected = {
            key: value
            for key, value in (expected | update).items()
            if value is not None
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert table.facts() == {"seen": batch_id}


def test_failed_batch_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("id",))
    table.upsert(1, spark.range(3).withColumn("value", lit(1)))
    failing_expr = when(col("id") < 3, 2).otherwise(raise_error("made-up failure"))
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(11, spark.range(4).withColumn("value", failing_expr))
    assert dict(table.read().collect()) == {0: 1, 1: 1, 2: 1}

    table.upsert(11, spark.range(2, 4).withColumn("value", lit(2)))
    assert dict(table.read().collect()) == {0: 1, 1: 1, 2: 2, 3: 2}


def test_small_key_lookup_uses_broadcast_join(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("id",))
    table.upsert(1, spark.range(1000).withColumn("value", lit(1)))
    table.upsert(
        2,
        spark.range(2).withColumns({"value": lit(2), TOMBSTONE_COLUMN: col("id") == 0}),
    )
    result_df = table.read(store_table(spark.range(-1, 3), None, "keys"))
    assert "BroadcastHashJoin" in get_initial_plan(result_df)
    assert dict(result_df.collect()) == {1: 2, 2: 1}


def get_parts_by_bucket(df) -> dict[str, set[int]]:
    parts = {}
    for file in df.inputFiles():
        if match := re.search(r"/(\d+)-\w+/_bucket=(\d+)/", file):
            parts.setdefault(match[2], set()).add(int(match[1]))
    return parts


def test_point_lookup_reads_one_bucket_and_compaction_is_incremental(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("id",), max_updates=1)
    for batch_id in range(1, 5):
        table.upsert(
            batch_id, spark.range(1000 // batch_id).withColumn("value", lit(batch_id))
        )
    assert len(get_parts_by_bucket(table.read(spark.range(1)))) == 1
    snapshots = sorted(
        min(parts) for parts in get_parts_by_bucket(table.read()).values()
    )
    assert snapshots == [1, 1, 1, 1, 1, 1, 3, 4]
    assert sorted(table.read().collect()) == [
        (key, max(batch_id for batch_id in range(1, 5) if key < 1000 // batch_id))
        for key in range(1000)
    ]


def test_refusal_with_null_area_is_counted_in_any_batch_order(spark, tmp_path):
    batches = [
        ("calls", [("A", None, "3", "111", "5")]),
        ("exams", [("A", "50", "臺南市東區", "1000101", "0")]),
        ("exams", [("A", "52", "臺南市北區", "1020101", "0")]),
    ]

    def compute_call_years(batch_order: tuple[int, ...]) -> list:
        store = RecordStore(spark, str(tmp_path / "".join(map(str, batch_order))))
        for batch_id in batch_order:
            table_name, records = batches[batch_id]
            merge_fn = store.merge_calls if table_name == "calls" else store.merge_exams
            merge_fn(
                create_raw_df(spark, table_name, records, first=batch_id), batch_id
            )
        return store.call_years().collect()

    results = run_in_parallel(
        spark, *[partial(compute_call_years, order) for order in permutations(range(3))]
    )
    assert results == [[("A", 111, 5, 3, "北區", 1)]] * 6


def test_incremental_triage_matches_full_recompute(spark, messy_dir, tmp_path):
    store = RecordStore(spark, str(tmp_path))
    merge_fns = {
        "calls": store.merge_calls,
        "socio": store.merge_socio,
        "exams": store.merge_exams,
    }
    for table_name, merge_fn in merge_fns.items():
        source_df = read_table(spark, messy_dir, table_name)
        for batch_id in BATCH_ORDER:
            merge_fn(select_batch(source_df, batch_id), batch_id)
    triaged_df = store.triage(read_table(spark, messy_dir, "invitees"))
    assert_matches_sql(
        triaged_df.select(triaged_df.columns[:7]),
        build_sql_statement("triage_invitees"),
        messy_dir,
    )
    assert_matches_sql(
        store.call_years(), build_sql_statement("prepare_call_years"), messy_dir
    )


def test_calls_with_area_need_no_home_district_and_replayed_batch_is_skipped(
    spark, worked_dir, tmp_path
):
    calls_df, exams_df = read_tables(spark, worked_dir, "calls", "exams")
    calls_df = calls_df.withColumn("area", lit("東區"))
    output_dir = str(tmp_path)
    home_districts = store_homes(exams_df, output_dir)
    merge_calls(calls_df, home_districts, 1, output_dir)
    failing_df = calls_df.filter(assert_true(col("row_seq").isNull()).isNull())
    stored_df = (
        merge_calls(failing_df, home_districts, 1, output_dir)
        .read()
        .select(*CALL_YEAR_COLUMNS)
    )
    assert not stored_df.isEmpty()
    assert to_multiset(stored_df) == to_multiset(
        build_person_years(calls_df, home_districts.read()).select(*CALL_YEAR_COLUMNS)
    )


def test_merges_batch_without_reading_store(spark, tmp_path, monkeypatch):
    store = RecordStore(spark, str(tmp_path))
    store.merge_exams(
        create_raw_df(spark, "exams", [("A", "50", "臺南市東區", "1000101", "0")]), 1
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable, "_current", lambda *args: pytest.fail("The store was read.")
        )
        for batch_id, call in [
            (2, ("A", None, "3", "111", "2")),
            (1, ("A", "北區", "4", "111", "5")),
        ]:
            store.merge_calls(
                create_raw_df(spark, "calls", [call], first=batch_id), batch_id
            )
    assert store.call_years().collect() == [("A", 111, 5, 4, "東區", 2)]


def test_merged_rows_are_counted_once_after_upserts_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("id", "call_year"), max_updates=2)

    def create_calls_df(num_people: int, call_count: int):
        columns = {"call_year": lit(111), "call_count": lit(call_count).cast("long")}
        return spark.range(num_people).withColumns(columns)

    table.upsert(1, create_calls_df(60, 100))
    table.upsert(2, create_calls_df(30, 200))
    for batch_id in (3, 4, 3, 5):
        table.merge(batch_id, create_calls_df(90, 1), "call_tallies")
    result_df = KeyedTable(spark, str(tmp_path), table.keys).read()
    assert to_multiset(result_df) == to_multiset(
        (key, 111, (203, 103, 3)[key // 30]) for key in range(90)
    )
    assert {min(parts) for parts in get_parts_by_bucket(result_df).values()} == {
        1,
        4,
        5,
    }
    with pytest.raises(SetupError, match="must be merged as call_tallies"):
        table.upsert(6, create_calls_df(1, 1))
