"""Test skewed corpora, where one id or one duplicated row makes up a third of the table."""

from collections import Counter

import pytest

from screenreach.llm.crowding import Crowding
from screenreach.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from screenreach.llm.shingles import with_row_hash
from screenreach.llm.substring_dedup import trim_repeats
from tests.llm.corpora import create_corpus_df, generate_text, count_by_columns
from tests.support import configured

NUM_REPEATS = 2000
ORIGINAL = (1, generate_text(1, 60))
NEAR_COPY = (7, f"{generate_text(1, 60)} too")
ANONYMOUS = (None, generate_text(2, 30))
PLACEHOLDERS = [(9, f"note {n}") for n in range(NUM_REPEATS)]
ROWS = [
    ORIGINAL,
    *[
        row
        for placeholder in PLACEHOLDERS
        for row in (placeholder, NEAR_COPY, ANONYMOUS)
    ],
]


@pytest.fixture
def docs(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield create_corpus_df(spark, ROWS)


def test_skewed_rows_are_deduplicated_and_restored(docs):
    hashed_df = with_row_hash(docs)
    skew = Crowding.find(hashed_df, "doc_id")
    deduplicated_df = skew.fold(hashed_df)
    assert count_by_columns(deduplicated_df, "doc_id", "text") == Counter(set(ROWS))
    assert count_by_columns(
        skew.unfold(deduplicated_df, hashed_df), "doc_id", "text"
    ) == Counter(ROWS)


def test_assigns_every_row_to_its_near_duplicate_group(docs):
    expected = {
        (1, 56, 1): 1,
        (7, 57, 1): NUM_REPEATS,
        (None, 26, None): NUM_REPEATS,
        (9, 1, 9): NUM_REPEATS,
    }
    assert count_by_columns(find_near_duplicate_groups(docs)) == expected


def test_drops_all_copies_of_a_near_duplicate(docs):
    expected = Counter(row for row in ROWS if row != NEAR_COPY)
    assert count_by_columns(drop_near_duplicates(docs), "doc_id", "text") == expected


def test_trims_repeated_substring_from_all_copies(docs):
    expected = Counter((7, " too") if row == NEAR_COPY else row for row in ROWS)
    assert count_by_columns(trim_repeats(docs), "doc_id", "text") == expected
