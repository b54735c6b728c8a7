"""Test block-wise hash counting: frequency levels and the number of shuffles."""

import math
import re
from fractions import Fraction

import numpy as np

from screenreach.llm import frequencies
from screenreach.llm.arrays import argsort_hashes
from screenreach.llm.shingles import HASH_BITS, with_row_hash, shingle_sets
from tests.llm.corpora import create_corpus_df
from tests.support import get_executed_plan


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.array([5, 2**63, 1, 5, 0, 2**63 + 1, 1], np.uint64)
    assert argsort_hashes(hashes).tolist() == [4, 2, 6, 0, 3, 1, 5]


def test_counts_document_frequency_across_blocks_and_shuffles_text_once(
    spark, monkeypatch
):
    monkeypatch.setattr(frequencies, "block_count", lambda *args: 13)
    rows = [
        (100 * n + copy_index, f"w{n} w{n}")
        for n in range(2, 12)
        for copy_index in range(n)
    ]
    shingles_df = shingle_sets(
        with_row_hash(create_corpus_df(spark, rows)), 1, Fraction(1)
    )
    shuffles = re.findall(r"- (\w*Exchange)", get_executed_plan(shingles_df))
    assert sorted(shuffles) == ["Exchange"] * 3 + ["ReusedExchange"]
    for row in shingles_df.collect():
        expected_level = math.ceil(
            frequencies.LEVELS_PER_DOUBLING * math.log2(row.doc_id // 100)
        )
        assert [token >> HASH_BITS for token in row.tokens] == [expected_level]
