"""Test exact deduplication against a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from screenreach.llm import exact_dedup, queries
from screenreach.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    create_corpus_df,
    get_physical_plan,
    generate_text,
    count_by_columns,
)

LONG_TEXT = generate_text(1, 5000)
BASIC_ROWS = [
    (3, "a b"),
    (1, "a \n\tb"),
    (2, " a b"),
    (4, "A b"),
    (5, LONG_TEXT + "x"),
    (6, LONG_TEXT + "y"),
]
SKEWED_ROWS = [
    (n, "one\ttext" if n % 2 else f"text {n % 1000}") for n in range(9000, 1000, -1)
]
CASES = [
    [],
    EDGE_CASE_ROWS + BASIC_ROWS,
    EDGE_CASE_ROWS + SKEWED_ROWS + [(7, "one text"), (None, None)] * 1000,
]


def group_duplicates(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    return groups


@pytest.mark.parametrize("rows", CASES)
def test_groups_match_brute_force(spark, rows):
    groups_df = find_exact_duplicates(create_corpus_df(spark, rows))
    assert count_by_columns(groups_df) == Counter(
        (doc_id, group[0][0], len(group), rank == 0, sha256(text.encode()).hexdigest())
        for text, group in group_duplicates(rows).items()
        for rank, (doc_id, _) in enumerate(group)
    )
    assert ("BroadcastHashJoin" in get_physical_plan(groups_df)) == (len(rows) > 1000)


@pytest.mark.parametrize("rows", CASES)
def test_retained_rows_are_unchanged(spark, rows):
    deduplicated_df = drop_exact_duplicates(create_corpus_df(spark, rows))
    expected_df = create_corpus_df(
        spark, [group[0] for group in group_duplicates(rows).values()]
    )
    assert deduplicated_df.columns == expected_df.columns
    assert count_by_columns(deduplicated_df) == count_by_columns(expected_df)


def test_skewed_group_is_split_in_one_range_shuffle(spark, monkeypatch):
    materialised_dfs = []
    monkeypatch.setattr(
        exact_dedup, "materialise", lambda df: materialised_dfs.append(df) or df
    )
    find_exact_duplicates(create_corpus_df(spark, CASES[-1]))
    assert re.findall(r"Exchange \w+", get_physical_plan(materialised_dfs[0])) == [
        "Exchange rangepartitioning"
    ]
    assert materialised_dfs[0].agg(F.max("group_size")).first()[0] < 1500


def test_job_matches_sql_and_uses_one_range_shuffle(spark, sample_dir):
    duplicates_df = queries.exact_copies(spark, sample_dir)
    assert re.findall(
        r"Exchange \w+|Python|Arrow", get_physical_plan(duplicates_df)
    ) == ["Exchange rangepartitioning"]
    assert_matches_sql(duplicates_df, queries.EXACT_COPIES_SQL, sample_dir)
