"""Pack documents into fixed-length training sequences, splitting as few as possible.

Only documents longer than a sequence are split. Pieces are hash-partitioned into fixed-size groups
so that each group reflects the corpus's length distribution, and each group is packed by bin
completion. This wastes about half a sequence per group compared with packing globally.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from screenreach.llm.arrays import (
    to_binary_array,
    iter_block_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from screenreach.llm.bin_completion import pack_bins
from screenreach.llm.pre_tokens import sanitise_text
from screenreach.llm.token_ids import Vocabulary
from screenreach.operators.joins import HotKeys
from screenreach.scratch import store, configure_workers

SEQUENCE_TOKENS = 2048
BLOCK_BYTES = 1 << 20


def tokenise_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split the ids into pieces of ``capacity`` tokens.

    Each output row has the ``doc_id``, the ``piece`` index, its ``start`` and ``length`` in tokens,
    and its ``ids`` as little-endian 32-bit integers. Only a document's last piece may be shorter.
    Null or empty text produces only the EOS token. Duplicate rows and null ids are processed
    normally, empty input returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    configure_workers(spark)
    broadcast_vocab = spark.sparkContext.broadcast(
        Vocabulary(Path(tokenizer_path).read_bytes())
    )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_block_slices(batch["text"], BLOCK_BYTES):
                token_ids, offsets = broadcast_vocab.value.encoder.encode(
                    batch["text"][block_slice]
                )
                token_counts = np.diff(offsets) + 1
                piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
                doc_indices = offsets_to_parent_indices(piece_offsets)
                piece_indices = (
                    np.arange(piece_offsets[-1]) - piece_offsets[doc_indices]
                )
                lengths = np.minimum(
                    token_counts[doc_indices] - piece_indices * capacity, capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][block_slice].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": lengths,
                        "ids": to_binary_array(
                            np.insert(token_ids, offsets[1:], eos_id),
                            lengths_to_offsets(lengths),
                        ),
                    }
                )

    texts_df = docs.select(col("doc_id").cast("long"), sanitise_text())
    return texts_df.mapInArrow(
        tokenise_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _pack_group(group: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    group = group.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece")]
    )
    bins = pack_bins(
        group["length"].to_pylist(), capacity, steps_per_piece * len(group)
    )
    lengths = np.concatenate(bins)
    bin_offsets = lengths_to_offsets([len(bin_items) for bin_items in bins])
    bin_indices = offsets_to_parent_indices(bin_offsets)
    token_offsets = lengths_to_offsets(lengths)
    # Equal-length pieces are interchangeable, so assign them to slots of that length in order.
    slot_indices = np.argsort(lengths, kind="stable")
    sequence_ids = group["sequence_id"][0].as_py() << 32 | bin_indices[slot_indices]
    offsets = (token_offsets[:-1] - token_offsets[bin_offsets[bin_indices]])[
        slot_indices
    ]
    return (
        group.drop_columns("sequence_id")
        .append_column("sequence_id", pa.array(sequence_ids))
        .append_column("offset", pa.array(offsets))
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_size: int = 8192,
    steps_per_piece: int = 25,
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each :func:`tokenise_into_pieces` row.

    Every piece is assigned; ``steps_per_piece`` only limits each group's search for a better
    packing. Equal-length pieces are assigned in id order. Other columns are passed through, but
    existing ``sequence_id`` and ``offset`` columns are replaced. Each duplicate row is packed
    separately, and empty input returns no rows.
    """
    configure_workers(pieces_df.sparkSession)
    pieces_df = pieces_df.drop("sequence_id", "offset")
    # Before packing, sequence_id temporarily holds the group id and offset holds a unique row id.
    materialised_df = store(
        pieces_df.withColumn("offset", monotonically_increasing_id())
    )
    num_groups = max(math.ceil(materialised_df.count() / group_size), 1)
    is_hot_key = HotKeys.find(materialised_df, "doc_id").slices() > 1
    group_hash = xxhash64("doc_id", "piece", when(is_hot_key, col("offset")))
    schema = StructType(list(materialised_df.drop("offset").schema)).add(
        "sequence_id", "long"
    )
    return (
        materialised_df.withColumn("sequence_id", pmod(group_hash, lit(num_groups)))
        .drop("offset")
        .groupBy("sequence_id")
        .applyInArrow(
            lambda group: _pack_group(group, capacity, steps_per_piece),
            schema.add("offset", "long"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with ordered ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
