"""Test the repetition filters against a brute-force reference."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from screenreach.llm import queries
from screenreach.llm.repetition import evaluate_repetition, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    create_corpus_df,
    get_physical_plan,
    generate_text,
    count_by_columns,
)


def find_repeated_ngram_positions(words: list[str], ngram_size: int) -> set[int]:
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return {start + offset for start in starts for offset in range(ngram_size)}


def compute_repetition_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    longest_repeat = next(
        length
        for length in range(len(words) + 1)
        if not find_repeated_ngram_positions(words, length + 1)
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(find_repeated_ngram_positions(words, 3)),
        len(find_repeated_ngram_positions(words, 5)),
        longest_repeat,
    )


@pytest.mark.parametrize("seed", range(20))
def test_suffix_and_lcp_arrays_match_brute_force(seed):
    rng = random.Random(seed)
    symbols = [*rng.choices(range(1, 2 + seed % 3), k=rng.randrange(80)), 0]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    suffixes = sorted(symbols[i:] for i in range(len(symbols)))
    assert [symbols[i:] for i in suffix_array] == suffixes
    assert list(lcp) == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "é#\n", "\n", "a\t", "<c> "]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ]
    result_df = evaluate_repetition(create_corpus_df(spark, rows))
    assert count_by_columns(result_df, *result_df.columns[:8]) == Counter(
        (doc_id, *compute_repetition_metrics(text or "")) for doc_id, text in rows
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_each_threshold_rejects_independently(spark):
    short_passage = generate_text(1, 20)
    long_passage = generate_text(2, 201)
    texts = [
        generate_text(3, 50),
        generate_text(3, 49),
        "la " * 60,
        f"{short_passage} {generate_text(4, 60)} {short_passage}",
        f"{short_passage} {generate_text(4, 100)} {short_passage}",
        f"{long_passage} {generate_text(5, 3000)} {long_passage}",
    ]
    results = (
        evaluate_repetition(create_corpus_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in results] == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]
    assert [row.kept for row in results] == [True, False, False, False, True, False]
    assert results[3].repeat_spans == [(0, 20), (80, 100)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert count_by_columns(
        evaluate_repetition(create_corpus_df(spark, rows)), "kept"
    ) == Counter([(False,)] * len(rows))


def test_job_matches_sql(spark, sample_dir):
    result_df = queries.repetition_verdicts(spark, sample_dir)
    assert_matches_sql(result_df, queries.WORD_STATISTICS_SQL, sample_dir)
