"""Quality filters that reject highly repetitive documents.

A word-level suffix array is built for each text. Adjacent suffixes with a common prefix form an
LCP interval, and the innermost interval around a suffix is the longest repeat that starts there.
All computation is map-side, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from screenreach.llm.arrays import (
    to_binary_array,
    is_run_start,
    to_list_array,
    offsets_to_parent_indices,
    is_utf8_char_start,
    to_struct_array,
    sum_segments,
)
from screenreach.llm.runtime import make_blockwise_udf
from screenreach.llm.words import Words

BLOCK_BYTES = 1 << 18
BASE_REPEAT_WORDS = 3
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    covered_words long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for the repetition filter. All lengths are in words."""

    min_words: int = 50
    max_base_repeat_percent: int = 50
    # Shorter repeats are common phrases and do not count towards coverage.
    min_repeat: int = 5
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 200


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array of a sequence whose last symbol is unique.

    Returns the start positions of the sorted suffixes, and the length of the longest common
    prefix (LCP) of each suffix and its predecessor.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    slots = np.arange(size)
    keys = symbols
    ranks = np.empty(size, np.int32)
    tied_levels = np.zeros(size, np.int8)
    level_ranks = []
    while len(slots):
        sort_order = np.argsort(keys)
        positions = suffix_array[slots] = suffix_array[slots][sort_order]
        is_first = is_run_start(keys[sort_order])
        ranks[positions] = np.maximum.accumulate(np.where(is_first, slots, 0))
        tied_levels[slots[~is_first]] += 1
        is_tied = ~(is_first & np.append(is_first[1:], True))
        slots = slots[is_tied]
        positions = positions[is_tied]
        keys = (
            ranks[positions].astype(np.int64) * size
            + ranks[positions + (1 << len(level_ranks))]
        )
        level_ranks.append(ranks.copy())

    # Ranks at level k compare substrings of 2**k symbols, so each level gives one bit of the LCP.
    lcp = np.zeros(size, np.int64)
    for level, ranks in reversed(list(enumerate(level_ranks))):
        slots = np.flatnonzero(tied_levels > level)
        matched = lcp[slots]
        is_equal = (
            ranks[suffix_array[slots - 1] + matched]
            == ranks[suffix_array[slots] + matched]
        )
        lcp[slots[is_equal]] += 1 << level
    return suffix_array, lcp


def _find_longest_repeats(words: Words) -> np.ndarray:
    """Return the length of the longest within-text repeat starting at each word."""
    encoded = to_binary_array(words.data, words.bounds).dictionary_encode()
    # Each text gets its own symbol range and sentinel, so one suffix array covers the whole block.
    alphabet_size = len(encoded.dictionary) + 1
    text_ids = np.arange(len(words.offsets) - 1)
    symbols = (
        offsets_to_parent_indices(words.offsets) * alphabet_size
        + encoded.indices.to_numpy()
        + 1
    )
    suffix_array, lcp = build_suffix_array(
        np.insert(symbols, words.offsets[1:], text_ids * alphabet_size)
    )
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    return np.delete(repeat_lengths, words.offsets[1:] + text_ids)


def _merge_repeat_spans(
    repeat_lengths: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge maximal repeats into spans. Return text-relative starts, ends and per-text offsets."""
    extends_left = np.append(0, repeat_lengths[:-1]) > repeat_lengths
    starts = np.flatnonzero((repeat_lengths >= min_length) & ~extends_left)
    ends = starts + repeat_lengths[starts]
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = is_run_start(text_ids) | (starts > np.roll(ends, 1))
    text_starts = offsets[text_ids[is_span_start]]
    span_offsets = np.searchsorted(starts[is_span_start], offsets)
    return (
        starts[is_span_start] - text_starts,
        ends[np.roll(is_span_start, -1)] - text_starts,
        span_offsets,
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_ids = pc.list_parent_indices(lines_by_text).to_numpy()[non_blank]
    keys = np.sort(
        text_ids * len(lines) + lines.dictionary_encode().indices.to_numpy()[non_blank]
    )
    return np.bincount(text_ids[~is_run_start(keys)], minlength=len(texts))


def _compute_metrics(min_repeat: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    repeat_lengths = _find_longest_repeats(words)
    base_starts, base_ends, base_offsets = _merge_repeat_spans(
        repeat_lengths, words.offsets, BASE_REPEAT_WORDS
    )
    starts, ends, offsets = _merge_repeat_spans(
        repeat_lengths, words.offsets, min_repeat
    )
    longest_by_text = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_by_text, offsets_to_parent_indices(words.offsets), repeat_lengths
    )
    byte_offsets = words.bounds[words.offsets]
    return to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=sum_segments(is_utf8_char_start(words.data), byte_offsets),
        n_symbols=sum_segments(_IS_SYMBOL[words.data], byte_offsets),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=sum_segments(base_ends - base_starts, base_offsets),
        covered_words=sum_segments(ends - starts, offsets),
        longest_repeat=longest_by_text,
        repeat_spans=to_list_array(to_struct_array(start=starts, end=ends), offsets),
    )


def evaluate_repetition(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Compute repetition metrics for each document and flag those that pass as ``kept``.

    ``repeat_spans`` is the union of all maximal repeats of at least ``thresholds.min_repeat``
    words, as half-open word ranges. First occurrences count, and occurrences may overlap. A
    document is ``base_failed`` if it is too short or too many of its words are in repeated
    trigrams. Otherwise it is kept if its covered fraction and longest repeat do not exceed their
    thresholds.

    Null or empty texts have no words and fail. Long texts are processed whole, in a single task.
    Rows are evaluated independently, so duplicate rows and null ids are preserved, and empty input
    returns no rows. Other columns are ignored.
    """
    metrics_udf = make_blockwise_udf(
        docs.sparkSession,
        partial(_compute_metrics, thresholds.min_repeat),
        _METRICS_SCHEMA,
        BLOCK_BYTES,
    )
    metrics_df = docs.select("doc_id", metrics_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )
    n_words = col("n_words")
    covered_fraction = col("covered_words") / greatest(n_words, lit(1))
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_base_repeat_percent * n_words
    )
    within_limits = (covered_fraction <= thresholds.max_covered_fraction) & (
        col("longest_repeat") <= thresholds.max_longest_repeat
    )
    return metrics_df.select(
        "*",
        covered_fraction.alias("covered_fraction"),
        base_failed.alias("base_failed"),
        (~base_failed & within_limits).alias("kept"),
    )
