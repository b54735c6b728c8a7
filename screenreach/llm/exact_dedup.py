"""Exact deduplication by sorting on the full text, using only built-in Spark functions.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort makes duplicates
adjacent, and each text is compared in full with the previous one. Hot keys that would overload a
partition are salted into slices, and the first rows of those slices are compared in a second pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from screenreach.operators.joins import HotKeys
from screenreach.session import materialise

# Range boundaries are collected to the driver, so the partition key holds only a text prefix. The
# text hash follows it to avoid skew from long shared headers. Neither determines text equality.
SPLITTER_BYTES = 32


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space and convert null to an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]+", " ")


def _build_duplicate_columns(
    partition_cols: list[str], doc_id: str, weight: Column
) -> dict[str, Column]:
    """Build window columns for each duplicate group's minimum id, total weight and first-row flag."""
    partition_window = Window.partitionBy(*partition_cols)
    previous_content = lag("content").over(
        partition_window.orderBy("content", asc_nulls_last(doc_id))
    )
    duplicate_window = partition_window.orderBy("content").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    return {
        "keep_id": F.min(doc_id).over(duplicate_window),
        "group_size": F.sum(weight).over(duplicate_window),
        "kept": ~previous_content.eqNullSafe(col("content")),
    }


def _mark_duplicates_in_slices(rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Sort rows and flag duplicates, per ``slice`` for hot keys. Other rows have a null slice."""
    salt_hash = xxhash64("doc_id", spark_partition_id())
    keyed_df = rows.withColumns(
        {
            "head": substring("content", 1, SPLITTER_BYTES),
            "content_hash": xxhash64("content"),
            "slice": when(hot_keys.slices() > 1, pmod(salt_hash, hot_keys.slices())),
        }
    )
    partition_cols = (
        ["head", "content_hash", "slice"]
        if hot_keys.by_slices
        else ["head", "content_hash"]
    )
    duplicate_cols = _build_duplicate_columns(partition_cols, "doc_id", lit(1))
    return (
        keyed_df.repartitionByRange(*partition_cols)
        .withColumns(duplicate_cols)
        .select(
            "doc_id",
            *duplicate_cols,
            sha2("content", 256).alias("text_sha256"),
            when(col("kept"), col("payload")).alias("payload"),
            "slice",
            when(col("kept") & col("slice").isNotNull(), col("content")).alias(
                "content"
            ),
        )
    )


def _group_by_content(docs: DataFrame, payload: Column) -> DataFrame:
    """Group rows by normalised text, preserving ``payload`` for the retained rows."""
    content = normalise_whitespace(col("text")).cast("binary").alias("content")
    content_df = docs.select("doc_id", content, payload.alias("payload"))
    hot_keys = HotKeys.find(content_df, "content")
    if not hot_keys.by_slices:
        return _mark_duplicates_in_slices(content_df, hot_keys)

    # Safe to broadcast: at most a few slices per shuffle partition, regardless of corpus size.
    marked_df = materialise(_mark_duplicates_in_slices(content_df, hot_keys))
    global_cols = _build_duplicate_columns(
        ["text_sha256"], "keep_id", col("group_size")
    )
    slices_df = marked_df.filter(col("content").isNotNull()).select(
        "text_sha256",
        "slice",
        *[column.alias(f"all_{name}") for name, column in global_cols.items()],
    )
    return marked_df.join(
        broadcast(slices_df), ["text_sha256", "slice"], "left"
    ).withColumns(
        {
            "keep_id": coalesce("all_keep_id", "keep_id"),
            "group_size": coalesce("all_group_size", "group_size"),
            "kept": col("kept") & coalesce("all_kept", lit(True)),
        }
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each row's ``kept`` flag and its duplicate group's ``keep_id`` and ``group_size``.

    Texts are duplicates if they match after :func:`normalise_whitespace`; ``text_sha256``
    identifies the group. Null and empty texts form one group, and long texts are compared in full.
    Exactly one row per group is kept, even if rows are identical: the one with the smallest id,
    with nulls ordered last. Empty input returns no rows, and other columns are ignored.
    """
    groups_df = _group_by_content(docs, lit(True))
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    return _group_by_content(docs, struct("*")).filter("kept").select("payload.*")
