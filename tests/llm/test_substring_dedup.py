"""Test suffix-array deduplication against a brute-force index of all sliding windows."""

import random
import re
from collections import Counter

import pytest

from screenreach.llm import passages
from screenreach.llm.substring_dedup import remove_repeats, trim_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    count_by_columns,
)


def deduplicate_brute_force(rows, window: int) -> Counter:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window, results = {}, Counter()
    for doc_id, data in sorted(
        encoded_docs, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + window], doc_id)
                != doc_id
            ):
                duplicate_mask[start : start + window] = b"\x01" * window
        spans = tuple(match.span() for match in re.finditer(b"\x01+", duplicate_mask))
        results[
            doc_id,
            len(data),
            spans,
            bytes(
                b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
            ),
        ] += 1
    return results


def collect_results(result_df) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    )


def generate_overlapping_documents() -> list:
    """Generate documents with shared excerpts near the window size, periodic text and a common passage."""
    rng = random.Random(0)
    sources = [
        generate_text(1, 300),
        generate_text(2, 300, "fr"),
        "ab" * 400,
        "\x00" * 400,
        "la la di " * 90,
    ]
    rows = []
    for doc_id in rng.sample(range(-50, 800), 150):
        excerpts = [
            (rng.choice(sources), rng.randrange(300)) for _ in range(rng.randrange(5))
        ]
        sizes = rng.choices([15, 16, 17, 48, 49, 50, 51, 99, 700], k=len(excerpts))
        rows.append(
            (
                doc_id,
                "".join(
                    text[start : start + n] for (text, start), n in zip(excerpts, sizes)
                ),
            )
        )
    rows += [
        (1000 + n, f"{generate_text(n, 2)} {sources[0][400:520]} {n}")
        for n in range(700)
    ]
    return (
        rows
        + EDGE_CASE_ROWS
        + [(2000, generate_text(906, 12_000)[900:2100]), (907, generate_text(907, 40))]
    )


@pytest.mark.parametrize(
    ("window", "reductions"), [(50, True), (50, False), (16, True)]
)
def test_matches_brute_force(spark, monkeypatch, window, reductions):
    monkeypatch.setattr(passages, "PIECE_WINDOWS", 1000)
    rows = generate_overlapping_documents()
    result_df = remove_repeats(create_corpus_df(spark, rows), window, reductions)
    assert collect_results(result_df) == deduplicate_brute_force(rows, window)


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 90)), (2, generate_text(2, 90)), (3, None)]]
)
def test_handles_tables_without_duplicate_substrings(spark, rows):
    assert collect_results(
        remove_repeats(create_corpus_df(spark, rows))
    ) == deduplicate_brute_force(rows, 50)


def test_trimming_preserves_multibyte_characters_and_other_columns(spark):
    passage = generate_text(1, 30)
    rows = [
        (1, f"é{passage}é"),
        (2, f"ĩ{passage}è"),
        (3, f" {passage}\n"),
        (4, None),
        (5, ""),
    ]
    expected_df = create_corpus_df(spark, [rows[0], (2, "ĩè"), *rows[3:]])
    trimmed_df = trim_repeats(create_corpus_df(spark, rows))
    assert trimmed_df.columns == expected_df.columns
    assert count_by_columns(trimmed_df) == count_by_columns(expected_df)
