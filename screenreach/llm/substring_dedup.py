"""Suffix-array deduplication: remove long substrings that occur in an earlier document.

A byte is removed if it lies in a window of ``window`` bytes that also occurs in a document with a
smaller id. Windows are matched against the original input and never cross document boundaries.
Suffixes are ranked by :mod:`prefix_doubling`, after :mod:`passages` has pruned those that do not
need ranking.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from screenreach.llm.arrays import (
    to_binary_array,
    iter_block_slices,
    is_run_start,
    flatten,
    to_list_array,
    lengths_to_offsets,
    is_utf8_char_start,
    to_struct_array,
)
from screenreach.llm.crowding import Crowding
from screenreach.llm.passages import (
    AnchorFilter,
    deduplicate_passage_bytes,
    find_shared_passages,
    split_into_passages,
)
from screenreach.llm.prefix_doubling import SEED_BYTES, find_repeated_spans
from screenreach.scratch import Scratch, store

WINDOW_BYTES = 50
BLOCK_BYTES = 1 << 20

_MAX_DOC_ID = 2**63 - 1
_REMOVAL_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"


def _keyed(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct and add its ordering key, row hash and text bytes."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return docs.select(
        doc_id.alias("doc"),
        xxhash64(doc_id, "text").alias("row"),
        col("text").cast("binary").alias("bytes"),
        struct("*").alias("document"),
    )


def _find_spans(keyed_df: DataFrame, window: int, reductions: bool) -> DataFrame:
    """Return the spans to remove from each row that has duplicated text. Spans may overlap."""
    if window < 2 * SEED_BYTES:
        raise ValueError(f"A window must have at least {2 * SEED_BYTES} bytes.")
    with Scratch(keyed_df.sparkSession) as scratch:
        passages_df = split_into_passages(keyed_df, window).withColumn(
            "key", xxhash64("row", "start")
        )
        span_dfs = []
        if reductions:
            # Long passages remove most of a duplicate in few rows; short ones then cover its edges.
            for split_interval in (32, 1):
                anchor_filter = AnchorFilter(2 * window // 3, split_interval)
                deduped_df = scratch.store(
                    deduplicate_passage_bytes(
                        find_shared_passages(passages_df, window, anchor_filter)
                    )
                )
                span_dfs.append(deduped_df.filter(col("bytes").isNull()).drop("bytes"))
                passages_df = deduped_df.filter(col("bytes").isNotNull())
            passages_df = scratch.store(
                find_shared_passages(passages_df, window, AnchorFilter(window - 2, 0))
            )
        span_dfs.append(find_repeated_spans(passages_df, window, scratch))
        spans_by_row = reduce(DataFrame.unionByName, span_dfs).groupBy("doc", "row")
        return store(
            spans_by_row.agg(collect_set(struct("start", "length")).alias("spans"))
        )


def _remove_block_spans(
    whole_characters: bool, texts: pa.Array, spans: pa.Array
) -> pa.Array:
    data, offsets = flatten(texts)
    text_ids = pc.list_parent_indices(spans).to_numpy()
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    starts = starts + offsets[text_ids]
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    is_span_start = is_run_start(text_ids) | (starts > np.roll(ends, 1))
    text_ids = text_ids[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    if whole_characters:
        padded = np.append(data, np.uint8(0))
        for _ in range(3):
            starts += ~is_utf8_char_start(padded[starts])
            ends -= ~is_utf8_char_start(padded[ends])

    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    span_offsets = np.searchsorted(text_ids, np.arange(len(offsets)))
    return to_struct_array(
        spans=to_list_array(
            to_struct_array(
                start=starts - offsets[text_ids], end=ends - offsets[text_ids]
            ),
            span_offsets,
        ),
        kept=to_binary_array(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    )


def _remove_repeated_spans(
    docs: DataFrame, window: int, reductions: bool, whole_characters: bool
) -> DataFrame:
    process_block = partial(_remove_block_spans, whole_characters)

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        blocks = iter_block_slices(texts, BLOCK_BYTES)
        return pa.concat_arrays(
            [process_block(texts[block], spans[block]) for block in blocks]
        )

    keyed_df = _keyed(docs)
    skew = Crowding.find(keyed_df, "doc")
    spans_df = _find_spans(skew.fold(keyed_df.drop("document")), window, reductions)
    joined_df = skew.rows.join(
        keyed_df, spans_df, ["doc", "row"], [spark_partition_id()], "left"
    )
    result = arrow_udf(remove_spans, _REMOVAL_SCHEMA)("document.text", "spans").alias(
        "result"
    )
    return joined_df.select("document", result).select("document", "result.*")


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, reductions: bool = True
) -> DataFrame:
    """Return each row's ``n_bytes``, maximal removed byte ``spans`` and ``kept`` UTF-8 bytes.

    Disabling ``reductions`` ranks every position, which gives the same result at a much higher
    cost. Null or empty texts have no bytes, and long texts are searched in chunks across tasks.
    Repeats within a document are kept. Rows with the same id are not deduplicated against each
    other, so duplicate rows get identical results. Null ids sort last. A heavily duplicated row is
    searched only once. Empty input returns no rows, and other columns are ignored.
    """
    n_bytes = (
        coalesce(octet_length("document.text"), lit(0)).cast("long").alias("n_bytes")
    )
    deduped_df = _remove_repeated_spans(
        docs.select("doc_id", "text"), window, reductions, whole_characters=False
    )
    return deduped_df.select("document.doc_id", n_bytes, "spans", "kept")


def trim_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove the spans found by :func:`remove_repeats` from each document's ``text``.

    Characters only partly covered by a span are kept, so texts remain valid UTF-8. A document is
    dropped if the removal leaves only whitespace. All other rows and columns are unchanged.
    """
    is_unchanged = size("spans") == 0
    kept_text = col("kept").cast("string")
    should_keep = is_unchanged | kept_text.rlike(r"[^\x20\x09-\x0D]")
    trimmed_text = when(is_unchanged, col("document.text")).otherwise(kept_text)
    # Filter and rewrite in one expression, because a separate filter would evaluate the UDF twice.
    rows = when(should_keep, array(col("document").withField("text", trimmed_text)))
    return _remove_repeated_spans(
        docs, window, reductions=True, whole_characters=True
    ).select(inline(rows))
