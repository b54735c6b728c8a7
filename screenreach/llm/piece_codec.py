"""SentencePiece encoding (using a max-plus parallel scan) and decoding.

Very large documents are split into fixed-size chunks, even mid-word. Each chunk produces a small
transfer matrix between the states at its two boundaries. Multiplying a document's matrices
associatively determines the best path's state at every boundary. Each chunk can then be backtraced
independently on any executor. Single-chunk documents require no shuffle.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    substr,
)

from screenreach.llm.arrays import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    is_utf8_char_start,
)
from screenreach.llm.piece_lattice import TransferMatrix, lattice, get_overhang
from screenreach.llm.piece_model import PieceModel, piece_model
from screenreach.llm.pre_tokens import sanitise_text
from screenreach.llm.runtime import make_blockwise_udf
from screenreach.scratch import store, configure_workers

CHUNK_BYTES = 1 << 14
BLOCK_BYTES = 5 << 20
DECODED_ROWS = 256

_CHUNKS_SCHEMA = "array<struct<before: binary, body: binary, after: binary>>"
_MATRIX_SCHEMA = "row long, chunk int, entries binary, exits binary, weights binary"
_OVERHANG_SCHEMA = "row long, chunk int, skip int, reach int"


def _split_into_chunks(chunk_bytes: int, context: int, texts: pa.Array) -> pa.Array:
    """Split texts at UTF-8 character boundaries, merging a short remainder into the last chunk."""

    def iter_chunks(text: bytes) -> Iterator[dict]:
        boundaries = [0]
        for boundary in range(chunk_bytes, len(text) - chunk_bytes + 1, chunk_bytes):
            while not is_utf8_char_start(text[boundary]):
                boundary -= 1
            boundaries.append(boundary)
        for start, end in pairwise([*boundaries, len(text)]):
            before = text[max(start - context, 0) : start]
            after = text[end : end + context]
            yield {"before": before, "body": text[start:end], "after": after}

    prepared_texts = PieceModel.prepare(texts).cast(pa.large_binary()).to_pylist()
    chunk_type = pa.struct(
        [(name, pa.binary()) for name in ("before", "body", "after")]
    )
    return pa.array(
        [list(iter_chunks(text)) for text in prepared_texts], pa.list_(chunk_type)
    )


def _compute_transfer_matrices(
    proto: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrices = [
            lattice(proto.value).transfer(before.as_py(), body.as_py(), after.as_py())
            for before, body, after in zip(
                batch["before"], batch["body"], batch["after"]
            )
        ]
        serialised_cols = {
            name: [array.tobytes() for array in arrays]
            for name, arrays in zip(TransferMatrix._fields, zip(*matrices))
        }
        yield pa.record_batch(
            {"row": batch["row"], "chunk": batch["chunk"], **serialised_cols}
        )


def _scan_overhangs(proto: bytes, doc_chunks: pa.Table) -> pa.Table:
    """Compute how far the best path's pieces extend past each chunk's start and end boundaries."""
    doc_chunks = doc_chunks.sort_by("chunk")
    matrices = []
    for chunk in doc_chunks.to_pylist():
        entry_states, exit_states = (
            np.frombuffer(chunk[name], np.int64) for name in ("entries", "exits")
        )
        weights = np.frombuffer(chunk["weights"]).reshape(
            len(entry_states), len(exit_states)
        )
        matrices.append(TransferMatrix(entry_states, exit_states, weights))
    overhangs = get_overhang(lattice(proto).boundary_states(matrices)).astype(np.int32)
    key_cols = {"row": doc_chunks["row"], "chunk": doc_chunks["chunk"]}
    return pa.table({**key_cols, "skip": overhangs[:-1], "reach": overhangs[1:]})


def _encode_in_chunks(
    texts: DataFrame, proto: Broadcast, chunks_col: Column
) -> DataFrame:
    spark = texts.sparkSession
    # Materialise the chunks so that the generated row ids stay stable across task retries.
    chunks_df = store(
        texts.withColumn("row", monotonically_increasing_id())
        .select("row", "carried", posexplode(chunks_col).alias("chunk", "parts"))
        .select("row", "chunk", "carried", "parts.*")
    )
    overhangs_df = (
        chunks_df.drop("carried")
        .mapInArrow(partial(_compute_transfer_matrices, proto), _MATRIX_SCHEMA)
        .groupBy("row")
        .applyInArrow(
            lambda doc_chunks: _scan_overhangs(proto.value, doc_chunks),
            _OVERHANG_SCHEMA,
        )
    )
    aligned_bytes = concat(
        substr("body", col("skip") + 1), substr("after", lit(1), "reach")
    )
    backtrace_udf = make_blockwise_udf(
        spark,
        lambda block: lattice(proto.value).best_paths(block),
        "array<int>",
        BLOCK_BYTES,
    )
    sorted_chunks = sort_array(collect_list(struct("chunk", "ids")))
    return (
        chunks_df.join(overhangs_df, ["row", "chunk"])
        .select("row", "chunk", "carried", backtrace_udf(aligned_bytes).alias("ids"))
        .groupBy("row")
        .agg(
            first("carried").alias("carried"),
            count("*").alias("n_chunks"),
            F.flatten(sorted_chunks["ids"]).alias("ids"),
        )
        .drop("row")
    )


def encode(
    docs: DataFrame,
    model_path: str,
    carry: tuple[str, ...] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Encode each full text, returning the ``carry`` columns, ``n_chunks`` and token ``ids``.

    For BPE models, the ids match the SentencePiece library exactly, regardless of ``chunk_bytes``.
    For unigram models, they follow a highest-scoring path, with ties broken deterministically for
    a given ``chunk_bytes``. No BOS or EOS token is added.

    Null or empty text produces no token ids. Duplicate rows and null document ids are preserved,
    empty input returns no rows, and columns not listed in ``carry`` are dropped.
    """
    spark = docs.sparkSession
    model_bytes = Path(model_path).read_bytes()
    max_piece_length = max(map(len, piece_model(model_bytes).piece_ids))
    if chunk_bytes < max_piece_length + 8:
        raise ValueError(
            f"A chunk must have at least {max_piece_length + 8} bytes to outreach any piece."
        )
    proto = spark.sparkContext.broadcast(model_bytes)
    texts_df = docs.select(struct(*carry).alias("carried"), sanitise_text())
    needs_chunking = octet_length("text") >= 2 * chunk_bytes

    def encode_unchunked(block: pa.Array) -> pa.Array:
        return lattice(proto.value).best_paths(PieceModel.prepare(block))

    token_ids = make_blockwise_udf(spark, encode_unchunked, "array<int>", BLOCK_BYTES)(
        "text"
    )
    chunks_col = make_blockwise_udf(
        spark,
        partial(_split_into_chunks, chunk_bytes, max_piece_length),
        _CHUNKS_SCHEMA,
        BLOCK_BYTES,
    )("text")
    return (
        texts_df.filter(~needs_chunking)
        .select(
            "carried", lit(1).cast("long").alias("n_chunks"), token_ids.alias("ids")
        )
        .unionByName(
            _encode_in_chunks(texts_df.filter(needs_chunking), proto, chunks_col)
        )
        .select("carried.*", "n_chunks", "ids")
    )


@lru_cache(maxsize=2)
def _build_piece_bytes(proto: bytes) -> pa.Array:
    """Build a lookup array from token id to decoded bytes."""
    model = piece_model(proto)
    piece_bytes = [piece_text.encode() for piece_text in model.spellings]
    for byte, piece_id in enumerate(model.byte_ids):
        piece_bytes[piece_id] = bytes([byte])
    piece_bytes[model.processor.unk_id()] = "\N{REPLACEMENT CHARACTER}".encode()
    return pa.array(piece_bytes, pa.large_binary())


def _decode(proto: bytes, id_arrays: pa.Array) -> Iterator[str]:
    piece_bytes = _build_piece_bytes(proto)
    unk_id = piece_model(proto).processor.unk_id()
    for start in range(0, len(id_arrays), DECODED_ROWS):
        batch = id_arrays[start : start + DECODED_ROWS]
        ids = batch.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(piece_bytes)), ids, unk_id)
        data, byte_offsets = flatten(piece_bytes.take(ids))
        row_offsets = lengths_to_offsets(
            pc.list_value_length(batch).fill_null(0).to_numpy()
        )
        for text in to_binary_array(data, byte_offsets[row_offsets]).to_pylist():
            yield text.removeprefix(b" ").decode(errors="replace")


def decode(spark: SparkSession, ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text, reversing :func:`encode`.

    As in the SentencePiece library, a U+2581 whitespace marker in the original text decodes to a
    space. Null and empty arrays decode to an empty string, and control ids are skipped. Unknown or
    null ids and invalid byte sequences become U+FFFD.
    """
    configure_workers(spark)
    proto = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    def decode_batch(id_arrays: pa.Array) -> pa.Array:
        return pa.array(list(_decode(proto.value, id_arrays)), pa.string())

    return arrow_udf(decode_batch, "string")(ids)
